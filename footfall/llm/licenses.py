"""Detect each file's licence by TF-IDF cosine similarity to templates, falling back to the nearest licence file.

A notice can appear anywhere, so a sliding window of the template's length scans the whole text. This stays cheap
because the vectors are sparse: a text is scanned only for templates with enough vocabulary overlap to reach the
threshold.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import run_indices, split_batches, run_offsets
from footfall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from footfall.llm.tables import spread, store, text_or_empty
from footfall.llm.words import ALPHANUMERIC, WordSpans
from footfall.operators.joins import look_up

UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?\z"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``inherited_from`` for each row of ``files``.

    A file gets the licence whose template best matches any window of its ``text``, if the cosine similarity is at
    least ``threshold``. Ties go to the longer template, then to the first. A file with no match inherits from the
    nearest ancestor directory with a licence file (LICENSE, COPYING, etc.), and ``inherited_from`` is that file's path.
    If a directory has several, the best match is used, with ties broken by path. An unmatched licence file is
    `UNKNOWN` and still overrides those in parent directories. If nothing applies, the licence is null.

    Tokens are lowercased alphanumeric runs. Template terms are weighted by inverse document frequency over all files,
    and out-of-vocabulary terms get the maximum weight. Paths are split on slashes, dropping empty segments. A null
    text has no notice, and a null path inherits nothing. Ids are passed through, so null ids, duplicate ids and
    duplicate rows are allowed. Other columns are ignored, and an empty input yields an empty result.
    """
    texts = spread(files.select("doc_id", "path", text_or_empty().alias("text")))
    vocabulary = _Vocabulary(templates)
    partial_counts = texts.select("text").mapInArrow(
        vocabulary.count_files, "term long, files long"
    )
    doc_frequencies = np.zeros(vocabulary.other + 1)
    for term_id, count in partial_counts.groupBy("term").sum("files").collect():
        doc_frequencies[term_id] = count

    matcher = _TemplateMatcher(vocabulary, doc_frequencies, threshold)
    schema = f"{texts.drop('text').schema.toDDL()}, license string, similarity double"
    return _with_inherited_licenses(
        store(texts.mapInArrow(matcher.add_notices, schema))
    )


def _with_inherited_licenses(notices: DataFrame) -> DataFrame:
    path_parts = F.array_remove(F.split("path", "/"), "")
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    files = notices.withColumns(
        {
            "folder": F.slice(
                path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))
            ),
            "license": F.coalesce("license", F.when(is_license_file, UNKNOWN)),
        }
    )
    license_info = F.struct(
        (-F.zeroifnull("similarity")).alias("order"), "path", "license", "similarity"
    )
    dir_licenses = (
        files.filter(is_license_file)
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min(license_info).alias("terms"))
    )

    # Resolve inheritance once per directory rather than once per file.
    depths = F.explode(F.sequence(F.lit(0), F.size("folder")))
    ancestors = files.select("folder").dropna().distinct().withColumn("depth", depths)
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    nearest_licenses = (
        look_up(ancestors, dir_licenses, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("terms", "depth").alias("terms"))
    )

    should_inherit = F.isnull("license")
    return look_up(files, nearest_licenses, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("license", "terms.license").alias("license"),
        F.when(should_inherit, F.col("terms.similarity"))
        .otherwise(F.col("similarity"))
        .alias("similarity"),
        F.when(should_inherit, F.col("terms.path")).alias("inherited_from"),
    )


class _Vocabulary:
    """Maps template words to term ids. Out-of-vocabulary words share the last id, ``other``."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.licenses = [name for name, texts in templates.items() for _ in texts]
        self.wordings = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        self._hashes = pa.array(
            np.unique(WordSpans(pc.utf8_lower(self.wordings), ALPHANUMERIC).hashes())
        )
        self.other = len(self._hashes)

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return their flattened term ids and per-text token counts."""
        words = WordSpans(pc.utf8_lower(texts), ALPHANUMERIC)
        return (
            pc.index_in(words.hashes(), self._hashes).fill_null(self.other).to_numpy(),
            words.counts,
        )

    def frequencies(self, term_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the term frequency matrix, with one row per text."""
        flat_indices = run_indices(lengths) * (self.other + 1) + term_ids
        return np.bincount(
            flat_indices, minlength=len(lengths) * (self.other + 1)
        ).reshape(len(lengths), self.other + 1)

    def count_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each term's document frequency. The ``other`` entry holds the total file count."""
        doc_frequencies = np.zeros(self.other + 1, np.int64)
        for batch in split_batches(batches):
            doc_frequencies[:-1] += np.count_nonzero(
                self.frequencies(*self.terms(batch["text"])), axis=0
            )[:-1]
            doc_frequencies[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.arange(len(doc_frequencies)), "files": doc_frequencies}
        )


class _TemplateMatcher:
    """Matches texts against licence templates stored as L2-normalized TF-IDF vectors."""

    def __init__(
        self, vocabulary: _Vocabulary, doc_frequencies: np.ndarray, threshold: float
    ):
        self._vocabulary = vocabulary
        self._threshold = threshold
        self._weights = 1 + np.log(
            (1 + doc_frequencies[-1]) / (1 + np.append(doc_frequencies[:-1], 0))
        )
        term_ids, self._lengths = vocabulary.terms(vocabulary.wordings)
        vectors = vocabulary.frequencies(term_ids, self._lengths) * self._weights
        self._vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def add_notices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            term_ids, lengths = self._vocabulary.terms(batch["text"])
            # Any window's similarity is bounded by the norm of the template vector restricted to terms in the text.
            upper_bounds = np.sqrt(
                (self._vocabulary.frequencies(term_ids, lengths) > 0)
                @ np.square(self._vectors.T)
            )
            offsets, matches = run_offsets(lengths), [[] for _ in lengths]
            for row, template_idx in zip(
                *np.nonzero(upper_bounds >= self._threshold - 1e-9)
            ):
                similarity = round(
                    self._best_window(
                        term_ids[offsets[row] :][: lengths[row]], template_idx
                    ),
                    9,
                )
                if similarity >= self._threshold:
                    name = self._vocabulary.licenses[template_idx]
                    matches[row].append(
                        (
                            name != ALL_RIGHTS_RESERVED,
                            similarity,
                            self._lengths[template_idx],
                            -template_idx,
                            name,
                        )
                    )
            best_matches = [max(row_matches, default=None) for row_matches in matches]
            licenses = pa.array(
                [match and match[-1] for match in best_matches], pa.string()
            )
            similarities = pa.array(
                [match and match[1] for match in best_matches], pa.float64()
            )
            yield batch.drop_columns("text").append_column(
                "license", licenses
            ).append_column("similarity", similarities)

    def _best_window(self, term_ids: np.ndarray, template_idx: int) -> float:
        """Return the maximum cosine similarity over template-length windows, using the whole text if it is shorter."""
        width = min(self._lengths[template_idx], len(term_ids))
        weights = self._weights[term_ids]
        cumulative_dots = np.append(
            0, np.cumsum(weights * self._vectors[template_idx, term_ids])
        )

        # A term entering or leaving a window with c other occurrences changes the squared norm by (2c + 1) * weight^2.
        sort_keys = term_ids.astype(np.int64) * (2 * len(term_ids)) + np.arange(
            len(term_ids)
        )
        sorted_keys = np.sort(sort_keys)
        in_vocabulary = term_ids != self._vocabulary.other
        rank = np.searchsorted(sorted_keys, sort_keys)
        num_before = (
            rank - np.searchsorted(sorted_keys, sort_keys - width, "right")
        ) * in_vocabulary
        num_after = (
            np.searchsorted(sorted_keys, sort_keys + width) - rank - 1
        ) * in_vocabulary
        sq_added = np.cumsum(weights**2 * (2 * num_before + 1))
        sq_removed = np.append(0, np.cumsum(weights**2 * (2 * num_after + 1)))
        return float(
            (
                (cumulative_dots[width:] - cumulative_dots[:-width])
                / np.sqrt(sq_added[width - 1 :] - sq_removed[:-width])
            ).max()
        )
