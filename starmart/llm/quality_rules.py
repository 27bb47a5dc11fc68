"""Quality rules: per-document text metrics and removal of boilerplate lines repeated within a host.

Uses only built-in Spark SQL functions. Lines are counted and matched by shuffling hashes only.
Metrics are computed without a shuffle, then each document is joined to its boilerplate positions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import (
    compute_once,
    let,
    extract_matches,
    positions,
    unwrap_with_text,
    row_struct,
    text_or_empty,
)
from starmart.operators.lookups import Lookups, fits_broadcast
from starmart.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
LOW_32_BITS_MASK = 2**32 - 1
TEXT_KEY = ["host_hash", "text_hash"]
LINE_KEY = ["host_hash", "line"]
# Maximum number of 64-bit blocks in the bitmap used to prefilter texts with boilerplate.
BITMAP_BLOCKS = 1 << 17


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate if it appears in more than ``line_documents`` documents from one host,
    regardless of host size. A document is rejected if it has fewer than ``min_words`` words before
    or after cleaning, or if its percentage of repeated or boilerplate words exceeds the limit.
    """

    line_documents: int = 4
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 75


def judge_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return ``doc_id``, quality metrics, the verdict and the cleaned ``text`` for each input row.

    Columns describing the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words
    covered by repeated 5-grams) and ``base_failed``. Columns describing the result of cleaning:
    ``n_removed_lines``, ``n_removed_words`` and ``kept``.

    Null text is treated as empty and rejected. Null hosts are grouped as one separate host.
    Duplicate rows get the same result, other columns are ignored and empty input returns no rows.
    """
    return _evaluate_quality(docs, limits, host).drop("row")


def keep_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns and boilerplate removed."""
    passed_docs = _evaluate_quality(docs, limits, host).filter("kept")
    return unwrap_with_text(
        passed_docs, F.when(F.col("n_removed_lines") > 0, F.col("text"))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return ``boilerplate`` positions and ``n_removed_words`` per ``host_hash`` and ``text_hash``.

    Heavily duplicated pages are preserved for the deduplication step. Identical texts count as one
    document. If near-duplicates would be rejected after losing their shared lines, the one with the
    smallest id keeps those lines.
    """
    texts = docs.select("doc_id", "text", *_text_key(host))
    frequent_lines = _find_frequent_lines(texts, limits)
    exempt_lines = _find_exempt_lines(texts, frequent_lines, limits)
    return materialize(
        frequent_lines.join(exempt_lines, [*TEXT_KEY, "line"], "left_anti")
        .groupBy(*TEXT_KEY)
        .agg(
            F.flatten(F.collect_list("positions")).alias("boilerplate"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )


def _find_frequent_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``positions`` and total ``line_words`` for each frequent line in each distinct text.

    ``n_words`` is the text's word count; ``n_frequent`` counts the words in all its frequent lines.
    """

    def to_line_struct(line: Column) -> Column:
        line_words = F.regexp_count(line, F.lit(WORD_PATTERN))
        return F.struct(_line_hash(line).alias("line"), line_words.alias("line_words"))

    hashed_texts = materialize(
        texts.select(
            *TEXT_KEY, compute_once(lines=F.transform(_split_lines(), to_line_struct))
        )
        .distinct()
        .withColumn(
            "n_words", F.aggregate("lines.line_words", F.lit(0), lambda acc, x: acc + x)
        )
    )
    frequent_line_keys = materialize(
        hashed_texts.select(
            "host_hash", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .dropna(subset="line")
        .groupBy(*LINE_KEY)
        .count()
        .filter(F.col("count") > limits.line_documents)
        .select(*LINE_KEY)
    )
    lines = (
        hashed_texts.select(
            *TEXT_KEY, "n_words", F.posexplode("lines").alias("position", "described")
        )
        .select(*TEXT_KEY, "n_words", "position", "described.*")
        .dropna(subset="line")
    )
    return materialize(
        Lookups(lines, "text_hash")
        .join(lines, frequent_line_keys, *LINE_KEY, how="left_semi")
        .groupBy(*TEXT_KEY, "n_words", "line")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("line_words").alias("line_words"),
        )
        .withColumn("n_frequent", _words_per_text())
    )


def _find_exempt_lines(
    texts: DataFrame, frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the lines exempt from removal so that one text per near-duplicate group is retained.

    Each line is exempt in at most one text: the one with the smallest id among those that could
    pass by keeping it. Later members of the group are assigned only lines missing from the first,
    and keep them if those lines alone make a valid document.
    """
    near_duplicate_lines = _find_near_duplicate_lines(frequent_lines, limits)
    candidate_keys = materialize(near_duplicate_lines.select(*TEXT_KEY).distinct())
    words, n_words, n_exempt = map(F.col, ("words", "n_words", "n_spared"))
    eligible_texts = (
        Lookups(texts, "doc_id")
        .join(texts, candidate_keys, *TEXT_KEY, how="left_semi")
        .select(
            *TEXT_KEY,
            "doc_id",
            compute_once(words=extract_matches(text_or_empty(), WORD_PATTERN)),
        )
        .filter(~_fails_base_rules(F.size(words), _count_repeat_words(words), limits))
        .groupBy(*TEXT_KEY)
        .agg(F.min("doc_id").alias("doc_id"))
    )
    id_is_null = F.isnull("doc_id").alias("lacks_id")
    sort_key = F.struct(
        id_is_null, "doc_id", "text_hash", "n_words", "n_copied", "line_words"
    )
    return materialize(
        near_duplicate_lines.join(eligible_texts, TEXT_KEY)
        .groupBy(*LINE_KEY)
        .agg(F.min(sort_key).alias("first"))
        .select(*LINE_KEY, "first.*")
        .withColumn("n_spared", _words_per_text())
        .filter(
            (n_exempt == F.col("n_copied"))
            | ~_fails_removal_rules(n_words, n_words - n_exempt, limits)
        )
        .select(*TEXT_KEY, "line")
    )


def _find_near_duplicate_lines(
    frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the lines that are frequent only because of near-duplicates.

    Includes only texts that fail the removal rules but would pass by keeping these lines. A text
    made up mostly of frequent lines is treated as a near-duplicate, and all near-duplicates sharing
    a line count as one document. ``n_copied`` is a text's word count over the lines that fall
    within the limit when counted this way.
    """
    n_words, n_frequent, n_copied = map(F.col, ("n_words", "n_frequent", "n_copied"))
    keys_within_limit = materialize(
        frequent_lines.groupBy(*LINE_KEY)
        .agg((F.count_if(n_frequent * 2 <= n_words) + 1).alias("n_documents"))
        .filter(F.col("n_documents") <= limits.line_documents)
        .select(*LINE_KEY)
    )
    failing_text_lines = frequent_lines.filter(
        _fails_removal_rules(n_words, n_frequent, limits)
    ).drop("positions")
    return materialize(
        Lookups(failing_text_lines, "text_hash")
        .join(failing_text_lines, keys_within_limit, *LINE_KEY, how="left_semi")
        .withColumn("n_copied", _words_per_text())
        .filter(~_fails_removal_rules(n_words, n_frequent - n_copied, limits))
    )


def _evaluate_quality(
    docs: DataFrame, limits: QualityThresholds, host: str
) -> DataFrame:
    """Compute the metrics, cleaned text and verdict for each document.

    Metrics are computed before the join so that Spark can prune the text when it is not selected.
    """
    keyed_docs = docs.select(row_struct(), "doc_id", *_text_key(host))
    joined = _with_boilerplate(keyed_docs, find_boilerplate_lines(docs, limits, host))
    cleaned = joined.withColumn("text", F.col("row.text")).select(
        "row",
        "doc_id",
        *_metric_columns(),
        F.coalesce(F.array_size("boilerplate"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"),
        _remove_boilerplate(F.col("boilerplate")).alias("text"),
    )
    return _with_verdict(cleaned, limits)


def _with_boilerplate(keyed_docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Add metrics and left join the boilerplate. Documents known to have none skip the shuffle."""
    if fits_broadcast(boilerplate):
        return _with_metrics(keyed_docs).join(boilerplate, TEXT_KEY, "left")
    candidate_docs, clean_docs = _split_by_bitmap(keyed_docs, boilerplate)
    lookups = Lookups(candidate_docs, "doc_id")
    joined = lookups.join(
        _with_metrics(candidate_docs), boilerplate, *TEXT_KEY, how="left"
    )
    return joined.unionByName(_with_metrics(clean_docs), allowMissingColumns=True)


def _split_by_bitmap(
    keyed_docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches in ``lookup`` and definite non-matches.

    The bitmap sets one bit per key, acting as a single-hash Bloom filter.
    """
    key_hash = F.xxhash64(*TEXT_KEY)
    block = F.pmod(F.shiftright(key_hash, 6), BITMAP_BLOCKS)
    bit = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = materialize(
        lookup.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
    )
    joined = keyed_docs.withColumn("block", block).join(
        F.broadcast(bitmap), "block", "left"
    )
    is_set = F.bit_get("bits", bit).eqNullSafe(1)
    return joined.filter(is_set).select(keyed_docs.columns), joined.filter(
        ~is_set
    ).select(keyed_docs.columns)


def _with_metrics(keyed_docs: DataFrame) -> DataFrame:
    return (
        keyed_docs.withColumn("text", F.col("row.text"))
        .select(
            *keyed_docs.columns,
            compute_once(
                words=extract_matches(text_or_empty(), WORD_PATTERN),
                lines=_split_lines(),
            ),
        )
        .select(*keyed_docs.columns, compute_once(**_metric_columns()))
    )


def _metric_columns() -> dict[str, Column]:
    text = F.col("row.text")
    words = F.col("words")
    lines = F.col("lines")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": _count_repeat_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _with_verdict(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    n_words, n_repeated, n_removed = map(
        F.col, ("n_words", "n_repeat_words", "n_removed_words")
    )
    base_failed = _fails_base_rules(n_words, n_repeated, limits)
    removal_failed = _fails_removal_rules(n_words, n_removed, limits)
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | removal_failed)}
    )


def _fails_base_rules(
    n_words: Column, n_repeated: Column, limits: QualityThresholds
) -> Column:
    is_repetitive = _exceeds_percent(n_repeated, n_words, limits.max_repeat_percent)
    return (n_words < limits.min_words) | is_repetitive


def _fails_removal_rules(
    n_words: Column, n_removed: Column, limits: QualityThresholds
) -> Column:
    exceeds_removal_limit = _exceeds_percent(
        n_removed, n_words, limits.max_removed_percent
    )
    return (n_words - n_removed < limits.min_words) | exceeds_removal_limit


def _exceeds_percent(count: Column, total: Column, percent: int) -> Column:
    return 100 * count.cast("long") > percent * total.cast("long")


def _text_key(host: str) -> list[Column]:
    return [
        F.xxhash64(host).alias("host_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _words_per_text() -> Column:
    return F.sum("line_words").over(Window.partitionBy(*TEXT_KEY))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_hash(line: Column) -> Column:
    """Hash a line after normalizing case, punctuation, whitespace and numbers.

    Returns null if the normalized line is empty.
    """
    normalized = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))
    line_hash = F.xxhash64(F.regexp_replace(normalized, "[0-9]+", "0"))
    return let(line_hash, lambda value: F.when(value != F.xxhash64(F.lit("")), value))


def _remove_boilerplate(boilerplate: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(positions(F.size(lines)), boilerplate)
        return F.array_join(
            F.transform(remaining_positions, lambda index: lines[index]), "\n"
        )

    return F.when(boilerplate.isNull(), text_or_empty()).otherwise(
        let(_split_lines(), join_remaining_lines)
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are prefiltered on the upper 32 bits of their hash; only matches are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(LOW_32_BITS_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(hashes: Column) -> Column:
        packed_keys = F.transform(
            hashes, lambda value, start: value.bitwiseAND(~LOW_32_BITS_MASK) + start
        )
        candidates = _filter_duplicate_keys(
            packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
        )
        repeat_starts = _filter_duplicate_keys(
            F.transform(candidates, to_ngram_struct), lambda ngram: ngram["text"]
        )["start"]
        covered_positions = F.transform(
            repeat_starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            F.size(F.array_distinct(F.flatten(covered_positions))),
        )

    starts = positions(F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.coalesce(let(hashes, count_covered_words), F.lit(0))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort primarily by that key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), filter_sorted)
