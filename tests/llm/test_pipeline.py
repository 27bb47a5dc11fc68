import numpy as np
import pytest

import corpus_pipeline
from starmart.runtime import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, [6, 5, 5, 5]), ([], [0] * 4)],
    ids=["odd", "empty"],
)
def test_filter_stages_preserve_input_schema(spark, corpus_dir, rows, counts):
    docs = documents(spark, rows)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, counts, strict=True):
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert (docs.dtypes, docs.count()) == (input_docs.dtypes, expected_count)
    assert pack(spark, docs, corpus_dir).filter("piece = 0").count() == counts[-1]
