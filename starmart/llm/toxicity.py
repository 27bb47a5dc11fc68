"""A toxicity classifier trained with weak supervision.

Labeling functions (lexicons and regex patterns) vote on every text in the corpus. A label model
estimates their accuracies and correlations and converts each text's votes into a probabilistic
label. A linear classifier over words and stems is trained on these labels, so it generalizes to
terms that no labeling function covers. Optional manual labels are used to mine additional lexicons
and to anchor the label model.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import apply_text_udf
from starmart.llm.columns import text_or_empty
from starmart.llm.examples import sample_examples, aggregate_labels
from starmart.llm.label_model import LabelModel
from starmart.llm.logistic import fit_sparse, sigmoid
from starmart.llm.terms import Terms, build_training_matrix, select_discriminative_terms
from starmart.llm.voters import LabelingFunctions
from starmart.runtime import materialize
from starmart.sources.files import Folder

MAX_EXAMPLES = 16_000
MAX_TERMS = 4096
MINED_LEXICONS = 8
TERMS_PER_EXAMPLE = 2
L1_PENALTY = 0.2
L2_PENALTY = 0.01
MODEL_FILE = "toxicity.json"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over ``terms``, with the labeling functions and label model used to fit it."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        lfs: LabelingFunctions = LabelingFunctions(),
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityClassifier":
        """Train on ``docs`` and any manual ``labels`` (``doc_id``, ``label``), where 1 is toxic.

        The label model is fitted on all distinct texts. Lexicon mining and classifier training
        each use at most ``max_examples`` texts and ``max_terms`` terms. Null labels are ignored.
        If ``docs`` is empty, the model scores every text 0.5.
        """
        labels = aggregate_labels(labels)
        mined = mine_lexicons(
            sample_examples(docs, labels, "doc_id", max_examples), max_terms
        )
        lfs = replace(lfs, lexicons={**lfs.lexicons, **mined})
        hashed_df = docs.select(
            "doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash")
        )
        label_model, weak_labels_df = _infer_weak_labels(
            _votes(hashed_df, labels, lfs), lfs
        )

        examples_df = sample_examples(
            hashed_df, weak_labels_df, "text_hash", max_examples
        )
        terms = select_discriminative_terms(examples_df, max_terms)
        features, targets, weights = build_training_matrix(examples_df, terms)
        weights = weights / weights.min(initial=np.inf)
        coefficients, intercept = fit_sparse(
            features, targets, weights, L1_PENALTY, L2_PENALTY
        )
        nonzero = np.flatnonzero(coefficients)
        return cls(
            lfs,
            label_model,
            [terms[i] for i in nonzero],
            coefficients[nonzero],
            intercept,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and toxicity probability (``score``) without a shuffle.

        Null or empty texts get the lowest score, and identical texts get the same score. Duplicate
        rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        score = apply_text_udf(docs.sparkSession, self._scores, "double")
        return docs.select("doc_id", score.alias("score"))

    def save(self, spark: SparkSession, folder: str) -> None:
        content = json.dumps(asdict(self), default=np.ndarray.tolist)
        Folder(spark, folder).create_text(MODEL_FILE, content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityClassifier":
        state = json.loads(Folder(spark, folder).read_text(MODEL_FILE))
        label_params = {
            name: np.array(value) for name, value in state["label_model"].items()
        }
        linear_params = (
            state["terms"],
            np.array(state["coefficients"]),
            state["intercept"],
        )
        return cls(
            LabelingFunctions(**state["voters"]),
            LabelModel(**label_params),
            *linear_params,
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = Terms(texts).occurrences(self.terms)
        return pa.array(sigmoid(features.times(self.coefficients) + self.intercept))


def mine_lexicons(
    examples_df: DataFrame, max_terms: int = MAX_TERMS
) -> dict[str, list[str]]:
    """Distribute the top-ranked terms of the toxic examples round-robin across several lexicons.

    Each example contributes only a few terms, which excludes the incidental words of a heavily
    duplicated toxic text.
    """
    terms = select_discriminative_terms(examples_df, max_terms)
    features, labels, _ = build_training_matrix(examples_df, terms)
    # Entries are sorted by example, then by term rank.
    rank = np.arange(len(features.rows)) - np.searchsorted(features.rows, features.rows)
    term_indices = features.columns[
        (rank < TERMS_PER_EXAMPLE) & (labels[features.rows] >= 0.5)
    ]
    top_terms = [terms[i] for i in np.unique(term_indices)]
    n_lexicons = min(MINED_LEXICONS, len(top_terms))
    return {f"mined_{n}": top_terms[n::n_lexicons] for n in range(n_lexicons)}


def _votes(
    hashed_df: DataFrame, labels: DataFrame, lfs: LabelingFunctions
) -> DataFrame:
    """Return the ``votes`` bitmask and mean manual ``label``, if any, for each ``text_hash``."""
    votes = apply_text_udf(hashed_df.sparkSession, lfs.vote, "long")
    votes_df = materialize(
        hashed_df.select("doc_id", "text_hash", votes.alias("votes"))
    )
    return materialize(
        votes_df.unionByName(votes_df.join(labels, "doc_id"), allowMissingColumns=True)
        .groupBy("text_hash", "votes")
        .agg(F.avg("label").alias("label"))
    )


def _infer_weak_labels(
    df: DataFrame, lfs: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each text's ``label``: manual if set, else posterior."""
    label = F.col("label")
    aggregates = (F.count_if(label.isNull()), F.sum(1 - label), F.sum(label))
    counts = df.groupBy("votes").agg(*aggregates).toArrow().sort_by("votes")
    votes, unlabeled, *labeled = (
        column.fill_null(0).to_numpy() for column in counts.columns
    )
    model = LabelModel.fit(lfs.flags(votes), unlabeled, np.array(labeled))
    posteriors = pa.table(
        {"votes": votes, "posterior": model.posterior(lfs.flags(votes))}
    )
    # Safe to broadcast: the number of labeling functions bounds the number of vote combinations.
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, joined_df.select(
        "text_hash", F.coalesce(label, "posterior").alias("label")
    )
