"""Parquet table store with atomic, multi-table batch commits.

Plain Parquet folders can't be updated safely, because a failed job leaves a partially written table. Here, a
batch only writes new folders, then commits a small manifest listing the live folders and all committed batch
IDs. Readers use the latest manifest, so they never see uncommitted data, and a restarted job can skip batches
it has already committed. Files are never overwritten, and only `Store.purge` deletes them. Concurrent writers
are not supported.

    <store>/manifests/<version>.json
    <store>/data/<write id>/table=<name>/part=<key>/*.parquet
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from copy import deepcopy
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.files import Folder, unique_folder_name

logger = logging.getLogger(__name__)

# Compaction skips folders of at least this size to limit write amplification.
_COMPACT_BYTES = 128 << 20


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and an optional date or numeric partition expression."""

    name: str
    schema: str
    partition: Callable[[], Column] | None = None

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partition_key(self) -> Column:
        return self.partition().cast("string") if self.partition else F.lit("0")


@dataclass(frozen=True)
class WriteResult:
    """The output of a single write. Reading it back is cheaper than recomputing it."""

    store: "Store"
    table: Table
    folders: dict[str, str]

    @property
    def partitions(self) -> list[str]:
        return list(self.folders)

    @property
    def rows(self) -> DataFrame:
        return self.store.scan(self.table, self.folders.values())


class Store:
    """The tables under ``path``, as of the latest committed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/manifests")
        self._manifest = {"version": 0, "batches": [], "tables": {}}
        if version := self._newest_version():
            self._manifest = json.loads(self._manifests.read_text(f"{version}.json"))

    def has_batch(self, batch_id: str) -> bool:
        return batch_id in self._manifest["batches"]

    def note(self, name: str, default):
        """Return a metadata value committed with `Batch.note`, or ``default`` if it is not set."""
        return self._manifest.get("notes", {}).get(name, default)

    def partitions(self, table: Table, since: str = "") -> list[str]:
        """Return the table's partition keys at or after ``since``, in lexicographic order."""
        return sorted(
            key for key in self._manifest["tables"].get(table.name, {}) if key >= since
        )

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the data folders of a table, or of the given partitions, relative to the store root."""
        folders_by_key = self._manifest["tables"].get(table.name, {})
        keys = sorted(folders_by_key if partitions is None else set(partitions))
        return [folder for key in keys for folder in folders_by_key.get(key, [])]

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.scan(table, self.folders(table, partitions))

    def scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def apply(
        self, batch_id: str, update_fn: Callable[..., object], *args, **kwargs
    ) -> bool:
        """Run ``update_fn(batch, ...)`` and commit its writes. Skip it and return False if already committed."""
        if self.has_batch(batch_id):
            logger.info(
                "Skipping batch %s, which %s already holds", batch_id, self.path
            )
            return False
        batch = self.begin(batch_id)
        update_fn(batch, *args, **kwargs)
        self.commit(batch)
        return True

    def begin(self, batch_id: str) -> "Batch":
        """Start a batch. If it is never committed, its files stay on disk but are never read."""
        manifest = deepcopy(self._manifest)
        manifest["version"] += 1
        manifest["batches"].append(batch_id)
        return Batch(self, batch_id, manifest)

    def commit(self, batch: "Batch") -> None:
        """Commit a batch. Raises FileExistsError if another batch was committed since it began."""
        temp_name = f"draft-{uuid4().hex}"
        self._manifests.write_text(temp_name, json.dumps(batch.manifest))
        self._manifests.rename(temp_name, f"{batch.manifest['version']}.json")
        self._manifest = batch.manifest
        logger.info(
            "Published batch %s as version %d of %s",
            batch.id,
            batch.manifest["version"],
            self.path,
        )

    def live_folders(self) -> set[str]:
        """Return the data folders in the current manifest. All others can be deleted while the store is not in use."""
        partitions = [
            folders
            for table in self._manifest["tables"].values()
            for folders in table.values()
        ]
        return {f"{self.path}/{folder}" for folders in partitions for folder in folders}

    def purge(self) -> list[str]:
        """Permanently delete data that the current manifest does not reference, such as replaced rows. Idempotent.

        Only folders written by this run are deleted. Stale folders from earlier runs are logged and returned for
        their owner to remove. Don't purge while a batch is open or a reader may still be using an older version.
        """
        paths = [f"{self.path}/data"]
        for _ in ("writes", "tables", "partitions"):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in Folder(self.spark, parent).names()
                if name != "_SUCCESS"
            ]
        skipped_paths = []
        for path in sorted(set(paths) - self.live_folders()):
            if (folder := Folder(self.spark, path)).is_own():
                folder.remove_own()
            else:
                skipped_paths.append(path)
        if skipped_paths:
            logger.warning(
                "Remove these outdated folders, which earlier runs wrote: %s",
                " ".join(skipped_paths),
            )
        return skipped_paths

    def _newest_version(self) -> int:
        """Find the latest version by binary search to avoid listing all manifests. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._manifests.contains(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


@dataclass(frozen=True)
class Batch:
    """A set of writes committed atomically. Until the commit, reads from ``store`` return the previous state."""

    store: Store
    id: str
    manifest: dict
    tables_written: set[Table] = field(default_factory=set)

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df``, rebalancing by partition key so that tasks don't each write a file to every partition."""
        output_df = df.select(
            *table.columns(),
            F.lit(table.name).alias("table"),
            table.partition_key().alias("part"),
        )
        return self._write(
            output_df.hint("rebalance", "part") if table.partition else output_df,
            [table],
        )[table]

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> WriteResult:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.clear(table, partitions)
        return self.append(table, df)

    def compact(self, table: Table, min_folders: int = 2) -> None:
        """Merge small folders, including this batch's, in each partition that has at least ``min_folders`` of them."""
        spark = self.store.spark
        path = self.store.path
        folders_to_merge = []
        for folders in self.manifest["tables"].get(table.name, {}).values():
            if len(folders) >= min_folders:
                small_folders = [
                    folder
                    for folder in folders
                    if Folder(spark, f"{path}/{folder}").size() < _COMPACT_BYTES
                ]
                if len(small_folders) >= min_folders:
                    folders[:] = [
                        folder for folder in folders if folder not in small_folders
                    ]
                    folders_to_merge += small_folders
        if folders_to_merge:
            self.append(table, self.store.scan(table, folders_to_merge))

    def note(self, name: str, value) -> None:
        """Set a small JSON-serializable metadata value to be committed with the tables."""
        self.manifest.setdefault("notes", {})[name] = value

    def forget(self, batch_id: str) -> None:
        """Remove a committed batch ID from the manifest. Only safe if that batch can never be replayed."""
        self.manifest["batches"] = [
            other_id for other_id in self.manifest["batches"] if other_id != batch_id
        ]

    def clear(self, table: Table, partitions: Iterable[str] | None = None) -> None:
        folders_by_key = self.manifest["tables"].get(table.name, {})
        for key in list(folders_by_key if partitions is None else partitions):
            folders_by_key.pop(key, None)

    def distribute(
        self, df: DataFrame, routes: Mapping[Table, Column]
    ) -> dict[Table, WriteResult]:
        """Append each row to the first table whose routing condition it matches, in a single pass over ``df``."""
        tables_by_column: dict[str, list[str]] = {}
        for table in routes:
            for name in table.columns():
                tables_by_column.setdefault(name, []).append(f"'{table.name}'")
        # Set columns to null for tables that don't define them; null columns cost nothing in Parquet.
        columns = [
            f"if(`table` IN ({', '.join(table_names)}), {name}, NULL) AS {name}"
            for name, table_names in tables_by_column.items()
        ]
        partition_cols = {
            "table": F.coalesce(
                *(F.when(condition, table.name) for table, condition in routes.items())
            ),
            "part": F.coalesce(
                *(
                    F.when(condition, table.partition_key())
                    for table, condition in routes.items()
                )
            ),
        }
        return self._write(
            df.withColumns(partition_cols).selectExpr(*columns, "`table`", "part"),
            routes,
        )

    def _write(
        self, df: DataFrame, tables: Iterable[Table]
    ) -> dict[Table, WriteResult]:
        write_path = f"data/{unique_folder_name('write')}"
        self.tables_written.update(tables)
        df.write.partitionBy("table", "part").parquet(f"{self.store.path}/{write_path}")
        return {
            table: self._register(table, f"{write_path}/table={table.name}")
            for table in tables
        }

    def _register(self, table: Table, folder: str) -> WriteResult:
        names = Folder(self.store.spark, f"{self.store.path}/{folder}").names()
        new_folders = {name.removeprefix("part="): f"{folder}/{name}" for name in names}
        for key, partition_folder in new_folders.items():
            self.manifest["tables"].setdefault(table.name, {}).setdefault(
                key, []
            ).append(partition_folder)
        return WriteResult(self.store, table, new_folders)
