"""Score text quality by comparing compressed sizes under per-class dictionaries.

One zstandard dictionary is trained on each class (good and bad). The full text is compressed with
both in short frames, so that long texts depend on the dictionary as much as short ones. The bytes
saved by the good dictionary, per byte of text, are calibrated into a probability.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import apply_text_udf
from starmart.llm.examples import collect_examples, sample_examples, aggregate_labels
from starmart.llm.logistic import fit_dense, sigmoid
from starmart.sources.files import Folder

MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
FRAME_BYTES = 512
COMPRESSION_LEVEL = 3
NUM_FOLDS = 3
# Length smoothing: at this size, compression savings and the short-text prior have equal weight.
SHORT_BYTES = 100
L2_PENALTY = 0.1
MODEL_FILES = ("bad.dictionary", "good.dictionary", "calibration.json")


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(cls, texts: np.ndarray, is_good: np.ndarray) -> "Dictionaries":
        return cls(
            _train_dictionary(texts[~is_good]), _train_dictionary(texts[is_good])
        )

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's percent saved by the good dictionary, short-text weight and bias."""
        compress_bad = _build_compressor(self.bad).compress
        compress_good = _build_compressor(self.good).compress
        bytes_saved = [
            sum(
                len(compress_bad(frame)) - len(compress_good(frame))
                for frame in _split_frames(text)
            )
            for text in texts
        ]
        sizes = np.array([len(text) + SHORT_BYTES for text in texts], float)
        return np.column_stack(
            [bytes_saved / sizes * 100, SHORT_BYTES / sizes, np.ones(len(texts))]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: Dictionaries
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> "CompressionClassifier":
        """Train on rows of ``doc_id`` and ``label``, where 1 is good and nulls are ignored.

        The sample is capped at ``max_examples`` distinct texts and ``max_bytes`` in total.
        Calibration uses out-of-fold features. With no labels, every score is 0.5.
        """
        sample_df = sample_examples(
            docs, aggregate_labels(labels), "doc_id", max_examples
        )
        examples = collect_examples(sample_df, max_bytes)
        texts = examples["text"].cast(pa.binary()).to_numpy()
        targets = examples["label"].to_numpy()
        weights = examples["weight"].to_numpy()
        is_good = targets >= 0.5
        features = np.zeros((len(texts), 3))
        folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % NUM_FOLDS
        for fold in range(NUM_FOLDS):
            is_held_out = folds == fold
            dictionaries = Dictionaries.train(
                texts[~is_held_out], is_good[~is_held_out]
            )
            features[is_held_out] = dictionaries.features(texts[is_held_out])
        coefficients = fit_dense(
            features, targets, weights / weights.min(initial=np.inf), L2_PENALTY
        )
        return cls(Dictionaries.train(texts, is_good), coefficients)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is good.

        Requires no shuffle. Null text is treated as empty and gets the short-text prior. Identical
        texts get identical scores, duplicate rows are preserved, other columns are ignored and
        empty input returns no rows.
        """
        score = apply_text_udf(docs.sparkSession, self._scores, "double")
        return docs.select("doc_id", score.alias("score"))

    def save(self, spark: SparkSession, folder: str) -> None:
        contents = (
            *astuple(self.dictionaries),
            json.dumps(self.coefficients.tolist()).encode(),
        )
        for name, content in zip(MODEL_FILES, contents):
            Folder(spark, folder).create_file(name, content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CompressionClassifier":
        bad, good, coefficients = map(Folder(spark, folder).read_file, MODEL_FILES)
        return cls(Dictionaries(bad, good), np.array(json.loads(coefficients)))

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = self.dictionaries.features(texts.cast(pa.binary()).to_pylist())
        return pa.array(sigmoid(features @ self.coefficients))


def _split_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + FRAME_BYTES] for start in range(0, len(text), FRAME_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw text if there are too few samples."""
    frames = [frame for text in texts for frame in _split_frames(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, frames, k=256, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(frames)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )
