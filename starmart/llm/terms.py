"""Word and stem feature extraction, and selection of terms that are predictive of a label."""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Batches, apply_text_udf, iter_text_slices
from starmart.llm.logistic import SparseMatrix
from starmart.runtime import ship_package

STEM_LENGTH = 5
STEM_MARKER = "-"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
UNICODE_PUNCTUATION = "¡¿«»„“”‘’…–—"
# Length normalization: each occurrence has weight 1 / sqrt(1 + n_words / SCALE_WORDS), so that
# chance matches do not accumulate in long texts.
SCALE_WORDS = 200
# Pseudocount that smooths each term's positive rate towards the overall positive rate.
PRIOR_TEXTS = 4


class Terms:
    """Terms extracted from a batch of texts: lowercased words and their prefix stems."""

    def __init__(self, texts: pa.Array):
        cleaned_texts = [
            text.translate(PUNCTUATION_TO_SPACE)
            for text in texts.cast("binary").to_pylist()
        ]
        token_lists = pc.ascii_split_whitespace(
            pa.array(cleaned_texts, pa.binary()).view(pa.string())
        )
        tokens = token_lists.flatten().dictionary_encode()
        words = pc.utf8_lower(pc.utf8_trim(tokens.dictionary, UNICODE_PUNCTUATION))
        prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, STEM_MARKER, "")
        lengths = pc.utf8_length(words).to_numpy()
        self._forms = [
            pc.if_else(lengths > 0, words, None),
            pc.if_else(lengths > STEM_LENGTH, stems, None),
        ]
        self._tokens = tokens.indices.to_numpy()
        self._starts = token_lists.offsets.to_numpy()

    def occurrences(self, vocabulary: Sequence[str]) -> SparseMatrix:
        """Return a sparse document-term matrix over the vocabulary, one entry per occurrence."""
        positions, columns = [], []
        for form in self._forms:
            vocab_indices = (
                pc.index_in(form, pa.array(vocabulary, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            positions.append(np.flatnonzero((vocab_indices >= 0)[self._tokens]))
            columns.append(vocab_indices[self._tokens[positions[-1]]])
        rows = (
            np.searchsorted(self._starts, np.concatenate(positions), side="right") - 1
        )
        row_weights = (1 + np.diff(self._starts) / SCALE_WORDS) ** -0.5
        shape = (len(row_weights), len(vocabulary))
        return SparseMatrix(rows, np.concatenate(columns), row_weights[rows], shape)

    def tallies(self, labels: np.ndarray) -> Batches:
        """Yield each term's document frequency and the label sum of the texts containing it."""
        rows = np.repeat(np.arange(len(labels)), np.diff(self._starts))
        for form in self._forms:
            terms = form.dictionary_encode("encode")
            pair_keys = np.sort(
                terms.indices.to_numpy()[self._tokens] * np.int64(len(labels)) + rows
            )
            term_ids, row_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(labels)
            )
            counts = {
                "n_texts": np.bincount(term_ids),
                "n_positive": np.bincount(term_ids, labels[row_ids]),
            }
            if len(term_ids):
                yield pa.record_batch({"term": terms.dictionary, **counts}).drop_null()


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return up to ``max_terms`` terms, ordered by descending smoothed positive rate.

    A term must occur in multiple positive examples and more than double the odds of a positive.
    """
    ship_package(examples.sparkSession)
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    n_positive = F.sum("n_positive")
    smoothed_rate = (n_positive + PRIOR_TEXTS * base_rate) / (
        F.sum("n_texts") + PRIOR_TEXTS
    )
    ranked_terms = (
        examples.mapInArrow(
            _count_terms, "term string, n_texts long, n_positive double"
        )
        .groupBy("term")
        .agg(
            n_positive.alias("n_positive"), F.round(smoothed_rate, 9).alias("sureness")
        )
        .filter(
            (F.col("n_positive") > 1.5)
            & (F.col("sureness") > 2 * base_rate / (1 + base_rate))
        )
        .orderBy(F.desc("sureness"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def build_training_matrix(
    examples: DataFrame, vocabulary: Sequence[str]
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, labels and weights of a bounded sample to the driver.

    The matrix has one entry for each term present in an example.
    """
    return_type = "array<struct<column: int, value: double>>"
    entries = apply_text_udf(
        examples.sparkSession, partial(_sparse_entries, vocabulary), return_type
    )
    sort_key = F.xxhash64("text").alias("order")
    features = examples.select(sort_key, entries.alias("entries"), "label", "weight")
    table = features.toArrow().sort_by("order")
    entry_lists = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    shape = (len(table), len(vocabulary))
    matrix = SparseMatrix(
        entry_lists.value_parent_indices().to_numpy(), columns, values, shape
    )
    return matrix, table["label"].to_numpy(), table["weight"].to_numpy()


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield from Terms(batch["text"][row_slice]).tallies(
                batch["label"][row_slice].to_numpy()
            )


def _sparse_entries(vocabulary: Sequence[str], texts: pa.Array) -> pa.Array:
    matrix = Terms(texts).occurrences(vocabulary)
    stride = len(vocabulary) + 1
    flat_indices, inverse = np.unique(
        matrix.rows * stride + matrix.columns, return_inverse=True
    )
    values = np.bincount(inverse, matrix.values).astype(float)
    fields = [(flat_indices % stride).astype(np.int32), values]
    offsets = np.searchsorted(flat_indices // stride, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["column", "value"])
    )
