import random

from starmart.operators.numbering import with_position
from starmart.operators.shaping import fingerprint
from starmart.runtime import session_settings
from starmart.schema import LONG, TEXT, Table
from tests.building import column, make_df

IDS = Table.of("ids", id=LONG)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_positions_have_no_gaps_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**60), 2**60), 3000)
    df = make_df(spark, IDS, ((n,) for n in ids)).repartition(5)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_position(df, ["id"], start=41)
    assert len(numbered_df.inputFiles()) > 1
    assert column(numbered_df, "position", "id") == list(range(41, 3041))


def test_numbering_empty_input_returns_no_rows(spark):
    assert with_position(make_df(spark, IDS, []), ["id"]).collect() == []


def test_dense_and_sparse_ids_get_same_positions(spark):
    for ids in ([-5, -4, 9], [-(2**63), 0, 2**63 - 1]):
        numbered_df = with_position(
            make_df(spark, IDS, zip(ids)), ["id"], "id", start=100
        )
        assert column(numbered_df, "id") == [100, 101, 102]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def hash_rows(*rows):
        return fingerprint(make_df(spark, Table.of("pairs", a=TEXT, b=TEXT), rows))

    a, b = ("x", None), (None, "x")
    assert hash_rows(a, b) == hash_rows(b, a)
    assert (
        len({hash_rows(), hash_rows(a), hash_rows(b), hash_rows(a, a), hash_rows(b, b)})
        == 5
    )
