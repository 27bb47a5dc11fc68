import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.compression_classifier import CompressionClassifier
from starmart.llm.examples import collect_examples, sample_examples
from starmart.llm.label_model import LabelModel
from starmart.llm.tables import DOCUMENTS, LABELS
from starmart.llm.toxicity import ToxicityClassifier
from starmart.sources.parquet import read_table, table_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table

LABELLED_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [CompressionClassifier, ToxicityClassifier]


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (queries.quality_scores, "quality", (0.97, 0.99)),
        (queries.toxicity_scores, "toxic", (0.99, 0.88)),
    ],
)
def test_held_out_predictions_meet_min_recall_and_are_calibrated(
    spark, query, label, least_recalls
):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = query(spark, input_dir).where("held_out")
    rows = held_out.join(read_table(spark, input_dir, LABELS), "doc_id").toPandas()
    recalls = (rows.predicted == rows[label]).groupby(rows[label]).mean()
    assert (recalls >= least_recalls).all()
    assert rows.score.mean() == pytest.approx(rows[label].mean(), abs=0.02)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_scores_are_independent_of_held_out_labels_metadata_and_partitioning(
    spark, data_dir, folder, query, folds, fold
):
    scores = query(spark, data_dir).collect()
    held_out_ids = [
        row.doc_id for row in scores if zlib.crc32(b"%d" % row.doc_id) % folds == fold
    ]
    assert held_out_ids == [row.doc_id for row in scores if row.held_out]
    flip_mask = F.col("doc_id").isin(held_out_ids).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(flip_mask) for name in LABELS.attributes
    }
    labels = read_table(spark, data_dir, LABELS).withColumns(flipped_labels)
    labels.write.parquet(table_path(folder, LABELS))
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    docs.repartition(3).write.parquet(table_path(folder, DOCUMENTS))
    assert_rows_equal(query(spark, folder), scores)


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(904, 1)],
        [(900, 0), (901, 1), (906, 1), (906, 0), (907, 1), (None, 1), (903, None)],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_scores_every_edge_case_row(spark, classifier, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = (
        classifier.fit(docs, table(spark, LABELLED_SCHEMA, labels))
        .score(docs)
        .collect()
    )
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_score_defaults_to_one_half_for_empty_training_set(spark, classifier):
    model = classifier.fit(
        documents(spark, []), table(spark, LABELLED_SCHEMA, [(1, 1)])
    )
    assert model.score(documents(spark, [])).collect() == []
    assert_rows_equal(model.score(documents(spark, [(1, "anything")])), [(1, 0.5)])


def test_sample_is_bounded_and_weights_sum_to_class_counts(spark):
    docs = documents(spark, ((n, generate_text(n)) for n in range(1000)))
    labels = table(spark, LABELLED_SCHEMA, ((n, int(n < 20)) for n in range(1000)))
    examples = sample_examples(docs, labels, "doc_id", max_examples=100)
    class_totals = examples.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert_rows_equal(class_totals, [(0.0, 50, 980.0), (1.0, 20, 20.0)])
    texts = collect_examples(examples, max_bytes=8000)["text"].to_pylist()
    assert 7000 < len("".join(texts).encode()) <= 8000


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recalls = [0.8, 0.6, 0.5, 0.7, 0.3, 0.1]
    false_positive_rates = [0.02, 0.01, 0.05, 0.03, 0.1, 0.1]
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((2, len(patterns))))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recall[:6] == pytest.approx(recalls, abs=0.04)
    assert model.precision == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.parents[6] == 4 or model.parents[4] == 6
    correlated_votes = np.array([[0, 0, 0, 0, 1, 0, 1]])
    empirical_posterior = y_true[(votes == correlated_votes).all(axis=1)].mean()
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        empirical_posterior, abs=0.02
    )


def test_classifier_learns_unlisted_toxic_term_without_labels(spark):
    # Synthetic abusive texts in which "zorblat" co-occurs with known toxic terms.
    rng = random.Random(0)
    toxic_terms = ["idiot", "pathetic", "crap", "shut up", "trottel", "zorblat"]

    def make_text(n):
        return " ".join(
            [
                generate_text(n),
                *(w for w in toxic_terms if n % 5 == 0 and rng.random() < 0.6),
            ]
        )

    docs = documents(spark, ((n, make_text(n)) for n in range(1500)))
    model = ToxicityClassifier.fit(docs, table(spark, LABELLED_SCHEMA, []))
    test_docs = documents(
        spark, [(1, f"{generate_text('a')} ZORBLAT, zorblat!"), (2, generate_text("a"))]
    )
    toxic_score, benign_score = (
        row.score for row in model.score(test_docs).orderBy("doc_id").collect()
    )
    assert "zorblat" in model.terms
    assert toxic_score > 5 * benign_score and benign_score < 0.1
