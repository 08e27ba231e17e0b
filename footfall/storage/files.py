"""File utilities for any filesystem that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Run ID embedded in the names of folders this run creates. Only paths that contain it can be deleted.
_RUN_MARK = uuid4().hex[:16]


def unique_folder_name(prefix: str) -> str:
    """Return a unique folder name tagged with the run ID, which allows this run to delete it later."""
    return f"{prefix}-{_RUN_MARK}-{uuid4().hex}"


def list_input_files(source_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``path`` of every input file, including empty files, and the file count.

    The paths stay in the JVM and are not collected into Python.
    """
    spark = source_df.sparkSession
    uris = source_df._jdf.inputFiles()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    uri_rdd = spark._jsc.sc().parallelize(
        uri_seq, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    uri_df = DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    )
    return uri_df.select(uri_to_path("value").alias("path")), len(uris)


def uri_to_path(uri_col: str) -> Column:
    """Percent-decode a column of file URIs, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


class Folder:
    """A folder on a Hadoop-compatible filesystem. Handles metadata only; Spark reads and writes the table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def require_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.absolute_path())

    def create(self) -> None:
        """Create the folder. Raises FileExistsError if it already exists."""
        self.require_new()
        self._fs.mkdirs(self._path)

    def create_for_this_run(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self.create()
        self._fs.deleteOnExit(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Names may be relative paths into existing subfolders."""
        if self.contains(new_name):
            raise FileExistsError(self._entry(new_name).toString())
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not rename {name} to {new_name} in {self._path.toString()}"
            )

    def is_own(self) -> bool:
        """Check whether this folder or one of its ancestors was named by `unique_folder_name` in this run."""
        return f"-{_RUN_MARK}-" in self._path.toString()

    def remove_own(self) -> None:
        if not self.is_own():
            raise PermissionError(f"this run didn't make {self.absolute_path()}")
        self._fs.delete(self._path, True)

    def _entry(self, name: str):
        return self._to_path(self._path, name)
