"""Remove exact and near-duplicate lines from a corpus using a deletion-neighbourhood join.

Two lines are within one edit if and only if deleting at most one word from each, at the same position, makes them
equal. Each line therefore emits its deletion variants as hashed join keys and is matched to the earliest line with the
same key. There is no all-pairs join within a key, so a footer in a third of the corpus costs one row per occurrence.

Two lossless steps reduce the number of variants. Exact duplicates are collapsed first, and a line emits variants only
if it shares one of k + 1 segments with another line, as any pair within k edits must. Everything runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tables import (
    document_key,
    fingerprint,
    with_document_key,
    spread,
    store,
    stored_alone,
    unpack_rows,
)
from footfall.operators.joins import look_up

_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Remove from each ``text`` the lines that equal an earlier line in the corpus or are within ``max_edits`` of one.

    Lines are split on LF and compared as sequences of words separated by ASCII whitespace. An edit inserts, deletes or
    replaces a word. Fuzzy matching applies only between lines of at least ``min_words`` words; shorter lines must
    match exactly. Lines are ordered by ``doc_id``, then line number, and an earlier line counts even if it is itself
    removed. A line of n words has about (2n)**``max_edits`` variants, so values above 1 only suit short lines.

    Returns every row with all its columns, the updated ``text``, and the counts of removed lines in ``exact_repeats``
    and ``near_repeats``, overwriting any columns with those names. Blank lines and null texts are unchanged, and long
    lines are never truncated. Null ids sort last. Rows with the same id and text are treated as one document and get
    the same result; different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if not 1 <= max_edits <= min_words:
        raise ValueError("max_edits must be from 1 to min_words")
    duplicate_lines = _find_duplicate_lines(
        docs.select(document_key(), "text"), max_edits, min_words
    )
    text = F.col("row.text")
    lines_to_remove = F.concat("exact", "near")
    return unpack_rows(
        with_document_key(docs).join(duplicate_lines, "document", "left"),
        text=F.when(F.isnull("exact"), text).otherwise(
            _remove_lines(text, lines_to_remove)
        ),
        exact_repeats=F.zeroifnull(F.array_size("exact")),
        near_repeats=F.zeroifnull(F.array_size("near")),
    )


@stored_alone
def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the line numbers of ``exact`` and ``near`` duplicates for each ``document`` that has any."""
    occurrences = store(_hash_lines(spread(texts), max_edits, min_words))
    distinct_lines = store(
        occurrences.groupBy(*_HASH_COLUMNS).agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    exact = look_up(
        occurrences.drop("segments"), distinct_lines.filter("copies > 1"), _HASH_COLUMNS
    ).filter("place != first")
    near = _find_near_duplicates(
        _with_words(_find_candidate_lines(distinct_lines), texts), max_edits
    )

    duplicates = exact.select("place.*", F.lit(True).alias("is_exact")).union(
        near.select("place.*", F.lit(False))
    )
    return duplicates.groupBy("document").agg(
        F.collect_set(F.when(F.col("is_exact"), F.col("line_no"))).alias("exact"),
        F.collect_set(F.when(~F.col("is_exact"), F.col("line_no"))).alias("near"),
    )


def _hash_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the location (``place``), fingerprint and segment hashes (``segments``) of every non-blank line."""
    raw_lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line, word_count = F.col("line"), F.col("words")
    # The explode stops the optimizer from inlining the normalization into every expression that reads the line.
    lines = raw_lines.select(
        F.struct("document", "line_no").alias("place"),
        F.explode(F.array(_normalize_whitespace(line))).alias("line"),
    )
    with_word_counts = lines.filter(line != "").withColumn(
        "words", F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    )
    segments = F.when(
        word_count >= min_words, _segment_hashes(line, word_count, max_edits)
    )
    return with_word_counts.select(
        "place", *fingerprint(line), segments.alias("segments")
    )


def _segment_hashes(line: Column, word_count: Column, max_edits: int) -> Column:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    Split the longer line into ``max_edits`` + 1 segments, with the last aligned to the end of the line. Either the last
    is unchanged, or some segment i is unchanged and shifted by at most i words. Depending on the longer line's length,
    there are two possible segment lengths.
    """

    def take_words(text: Column, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(" "), count)

    def hash_segments(length: Column) -> list[Column]:
        ends = [
            (i, (i + 1) * length + shift)
            for i in range(max_edits)
            for shift in range(-i, i + 1)
        ]
        prefixes = [*((i, take_words(line, end)) for i, end in ends), (max_edits, line)]
        return [
            F.xxhash64(F.lit(i), take_words(prefix, -length)) for i, prefix in prefixes
        ]

    length = F.floor(word_count / (max_edits + 1)).cast("int")
    divides_evenly = word_count % (max_edits + 1) == 0
    return F.when(divides_evenly, F.array(*hash_segments(length))).otherwise(
        F.array(*hash_segments(length), *hash_segments(length + 1))
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines are already normalized and skip the regex."""
    needs_normalizing = line.contains("  ")
    for char in "\t\x0b\x0c\r":
        needs_normalizing |= line.contains(char)
    return F.trim(
        F.when(needs_normalizing, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each near-duplicate candidate, with a ``serial`` id that increases in the same order."""
    segments = distinct_lines.select(
        F.col("first").alias("place"), F.explode("segments").alias("segment")
    )
    shared_segments = segments.groupBy("segment").count().filter(F.col("count") > 1)
    candidates = store(
        look_up(segments, shared_segments, "segment", "semi").select("place").distinct()
    )
    return store(
        candidates.orderBy("place").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )


def _with_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    by_document = candidates.groupBy("place.document").agg(
        F.collect_list(F.struct("serial", "place")).alias("wanted")
    )
    candidate_docs = texts.join(by_document, "document").select(
        "wanted", F.split("text", "\n").alias("lines")
    )
    line = _normalize_whitespace(F.col("lines")[F.col("place.line_no")])
    lines = candidate_docs.select("lines", F.inline("wanted")).select(
        "serial", "place", line.alias("line")
    )
    return store(lines.dropDuplicates(["serial"])).select(
        "serial", "place", F.split("line", " ").alias("words")
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line that is within ``max_edits`` of an earlier line."""
    expanded = lines.select(
        "serial", F.lit([]).cast("array<int>").alias("gaps"), "words"
    )
    for _ in range(max_edits - 1):
        expanded = _expand_deletions(expanded)
    variants = store(_generate_variant_keys(expanded))
    serial_bounds = variants.groupBy("variant").agg(
        F.min("serial").alias("earlier"), F.max("serial").alias("latest")
    )
    matches = look_up(
        variants, serial_bounds.filter("earlier < latest"), "variant"
    ).filter("earlier < serial")
    pairs = matches.select("serial", "earlier").distinct().join(lines, "serial")
    pairs = pairs.join(
        lines.select(F.col("serial").alias("earlier"), F.col("words").alias("other")),
        "earlier",
    )
    return pairs.filter(
        _word_edit_distance(F.col("words"), F.col("other")) <= max_edits
    ).select("place")


def _expand_deletions(lines: DataFrame) -> DataFrame:
    """Emit every variant with zero or one word deleted and an empty word marking the gap, identified by ``gaps``."""
    words, gap_id = F.col("words"), F.col("way")
    prefix = F.slice(words, 1, F.shiftright(gap_id, 1))
    suffix = F.slice(words, F.shiftright(gap_id + 1, 1) + 1, F.size(words))
    variants = lines.withColumn(
        "way", F.explode(F.sequence(F.lit(0), 2 * F.size(words)))
    )
    return variants.withColumns(
        {
            "gaps": F.array_append("gaps", gap_id),
            "words": F.concat(prefix, F.lit([""]), suffix),
        }
    )


def _generate_variant_keys(lines: DataFrame) -> DataFrame:
    """Emit a join key per word of each line: the hash of the line without that word, combined with its position.

    The full line is also keyed at every position, to match lines that have an extra word there. A line's hash is the
    XOR of its (word, position) hashes, so a running XOR computes all variants in linear time.
    """
    words = lines.repartition("serial", "gaps").select(
        "serial", "gaps", F.posexplode("words").alias("at", "word")
    )
    pos = F.col("at")
    word_hash = F.xxhash64("word", pos)
    shifted_hash = F.xxhash64("word", pos - 1)
    words = words.select(
        "serial",
        "gaps",
        "at",
        word_hash.alias("in_place"),
        shifted_hash.alias("moved_up"),
    )

    line_window = Window.partitionBy("serial", "gaps").orderBy("at")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = (
        F.bit_xor("in_place").over(running_window).bitwiseXOR(F.col("in_place"))
    )
    suffix_hash = (
        F.bit_xor("moved_up")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("moved_up").over(running_window))
    )
    hashed = words.select(
        "serial",
        "at",
        prefix_hash.bitwiseXOR(suffix_hash).alias("shortened"),
        F.bit_xor("in_place").over(full_window).alias("whole"),
    )
    keys = F.array(
        F.xxhash64("shortened", pos),
        F.xxhash64("whole", pos + 1),
        F.when(pos == 0, F.xxhash64("whole", pos)),
    )
    return hashed.select("serial", F.explode(keys).alias("variant")).dropna()


def _word_edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance between two word arrays, which must differ.

    Strips the common prefix and suffix, then encodes each remaining word as one character for ``levenshtein``.
    """

    def common_prefix_length(a: Column, b: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False
            ).cast("int")
            - 1
        )

    prefix_len = common_prefix_length(left, right)
    common_len = F.least(
        prefix_len + common_prefix_length(F.reverse(left), F.reverse(right)),
        F.size(left),
        F.size(right),
    )

    def compute_distance(trimmed_pair: Column) -> Column:
        def encode_word(word: Column) -> Column:
            code_point = F.array_position(F.flatten(trimmed_pair), word) + 0xFFFF
            return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

        return F.levenshtein(
            *(
                F.array_join(F.transform(trimmed_pair[side], encode_word), "")
                for side in (0, 1)
            )
        )

    return _evaluate_once(
        F.array(
            *(
                F.slice(words, prefix_len + 1, F.size(words) - common_len)
                for words in (left, right)
            )
        ),
        compute_distance,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return _evaluate_once(F.split(text, "\n"), join_remaining)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once rather than per array element that ``func`` visits."""
    return F.transform(F.array(value), func)[0]
