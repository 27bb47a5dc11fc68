"""Detect and remove test set contamination in training documents using only built-in Spark SQL.

The hashes of the benchmark's word n-grams are broadcast and joined to every document n-gram during
the scan. Matches are verified against the n-gram text to rule out hash collisions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import (
    ascii_lower,
    compute_once,
    document_key,
    let,
    extract_matches,
    positions,
    unwrap_with_text,
    row_struct,
    text_or_empty,
)
from starmart.operators.shaping import union_all
from starmart.runtime import materialize

# ASCII letters and digits, plus all non-ASCII characters.
WORD_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 128


class Benchmark:
    """An n-gram index of test items, built from rows of ``item_id`` and ``text``.

    Matching is case-insensitive for ASCII only. An item shorter than ``window`` words yields one
    n-gram; an item with null text or no words yields none. An item with a null id still matches but
    is omitted from ``item_ids``. An index larger than ``max_broadcast_bytes`` is split into blocks,
    each requiring one scan of the documents.

    Documents with null text have no words and never match, duplicate rows get the same result, and
    empty input returns no rows. Additional columns may have any name.
    """

    def __init__(
        self,
        items_df: DataFrame,
        window: int = 10,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        ngram_length = F.least(F.size("words"), F.lit(window))
        self._ngrams = materialize(
            items_df.select("item_id", compute_once(words=_words()))
            .filter(F.size("words") > 0)
            .withColumn("length", ngram_length)
            .transform(_explode_ngrams)
            .groupBy("hash", "length", _ngram_text().alias("ngram"))
            .agg(F.collect_set("item_id").alias("item_ids"))
        )
        row_bytes = (
            F.octet_length("ngram")
            + F.octet_length(F.to_json("item_ids"))
            + ROW_OVERHEAD_BYTES
        )
        self._lengths, total_bytes = self._ngrams.agg(
            F.collect_set("length"), F.sum(row_bytes)
        ).first()
        self._blocks = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``spans``.

        ``n_hit`` counts the words covered by any matching n-gram. Spans give their zero-based word
        offsets, with an exclusive end.
        """
        n_words = F.regexp_count(text_or_empty(), F.lit(f"[{WORD_CHARACTERS}]+")).cast(
            "long"
        )
        word_counts_df = docs.select(
            document_key().alias("key"), n_words.alias("n_words")
        )
        return word_counts_df.join(self._hits(docs), "key", "left").select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        keyed_df = docs.select(row_struct(), document_key().alias("key"))
        return keyed_df.join(self._hits(docs), "key", "left_anti").select("row.*")

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Return all rows with matched words and their trailing separators removed."""
        keyed_df = docs.select(row_struct(), document_key().alias("key"))
        joined_df = keyed_df.join(self._hits(docs), "key", "left")
        spans = F.col("spans")
        return unwrap_with_text(
            joined_df,
            F.when(spans.isNotNull(), _remove_spans(F.col("row.text"), spans)),
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Aggregate n-gram matches into one row per contaminated document ``key``."""
        doc_ngrams_df = (
            docs.select(compute_once(key=document_key(), words=_words()))
            .withColumn(
                "length", F.explode(F.lit(sorted(self._lengths)).cast("array<int>"))
            )
            .transform(_explode_ngrams)
        )
        matches_df = union_all(
            self._verified(doc_ngrams_df, block) for block in range(self._blocks)
        )
        return materialize(
            matches_df.groupBy("key")
            .agg(*(_sorted_union(name).alias(name) for name in ("hit", "item_ids")))
            .select(
                "key",
                F.size("hit").cast("long").alias("n_hit"),
                "item_ids",
                let(F.col("hit"), _runs).alias("spans"),
            )
        )

    def _verified(self, doc_ngrams_df: DataFrame, block: int) -> DataFrame:
        lookup_df = (
            self._ngrams.filter(F.pmod("hash", F.lit(self._blocks)) == block)
            .groupBy("hash")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("ngram", "item_ids"))).alias(
                    "ngrams"
                )
            )
        )
        start = F.col("start")
        return materialize(
            doc_ngrams_df.join(F.broadcast(lookup_df), "hash")
            .select(
                "key",
                F.sequence(start, start + F.col("length") - 1).alias("hit"),
                F.try_element_at("ngrams", _ngram_text()).alias("item_ids"),
            )
            .filter(F.isnotnull("item_ids"))
        )


def _words() -> Column:
    return extract_matches(ascii_lower(text_or_empty()), f"[{WORD_CHARACTERS}]+")


def _ngram_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _ngram_text() -> Column:
    return F.concat_ws(" ", _ngram_words())


def _explode_ngrams(worded: DataFrame) -> DataFrame:
    """Return one row per n-gram of ``length`` words, with its ``start`` and ``hash``."""
    starts = positions(F.size("words") - F.col("length") + 1)
    return worded.withColumn("start", F.explode(starts)).withColumn(
        "hash", F.xxhash64(_ngram_words())
    )


def _sorted_union(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))


def _runs(ordered: Column) -> Column:
    """Merge consecutive integers in a sorted array into half-open spans."""
    run_starts = F.filter(
        ordered, lambda x, i: ~F.get(ordered, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(ordered, lambda x, i: ~F.get(ordered, i + 1).eqNullSafe(x + 1))
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def select_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    prefix = F.regexp_extract(text, f"^[^{WORD_CHARACTERS}]*", 0)
    words = extract_matches(text, f"[{WORD_CHARACTERS}]+[^{WORD_CHARACTERS}]*")
    return F.concat_ws("", prefix, let(words, select_unmatched_words))
