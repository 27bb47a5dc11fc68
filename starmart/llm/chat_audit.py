"""Compute content digests of formatted conversations for reconciliation with their source."""

import hashlib
from collections import Counter
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.batches import Batches
from starmart.llm.chat import formatted_text
from starmart.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, unescape
from starmart.llm.columns import compute_once
from starmart.runtime import ship_package

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "fault": pa.string(),
    }
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_COLUMNS = {"turns": "turns_sha256", "learned": "loss_sha256"}
ROWS_PER_BATCH = 10_000


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Hash each conversation's parsed turns and the text that contributes to the training loss.

    A turn is hashed as its role and its text, each followed by a line feed. Text is shuffled only
    for multi-row conversations, which are hashed incrementally, row by row. ``fault`` holds the
    conversation's first validation error, if any.
    """
    ship_package(formatted.sparkSession)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = compute_once(
        turns=template.parse(formatted_text()),
        learned=F.array_join(F.transform(loss_texts, unescape), ""),
        formatted_chars=F.length(formatted_text()),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    texts = {"turns": F.array_join(lines, ""), "learned": F.col("learned")}
    is_single_row = F.col("is_last") & (F.col("position") == 0)
    return (
        formatted.select(
            F.col("conv_id").cast("long"), "position", "is_last", "fault", parsed
        )
        .withColumns({"n_turns": F.size("turns"), "loss_chars": F.length("learned")})
        .withColumns(
            {
                DIGEST_COLUMNS[name]: F.when(is_single_row, F.sha2(texts[name], 256))
                for name in texts
            }
        )
        .withColumns(
            {name: F.when(is_single_row, "").otherwise(texts[name]) for name in texts}
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(_digest_conversations, from_arrow_schema(DIGEST_SCHEMA))
    )


def _digest_conversations(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, rows: Iterable[dict]) -> dict:
    hashers = {name: hashlib.sha256() for name in DIGEST_COLUMNS}
    counts = Counter()
    first_error = None
    for row in rows:
        for name, hasher in hashers.items():
            hasher.update(row[name].encode())
        counts.update({name: row[name] for name in COUNT_COLUMNS})
        first_error = first_error or row["fault"]
    digests = {
        digest_col: row[digest_col] or hashers[name].hexdigest()
        for name, digest_col in DIGEST_COLUMNS.items()
    }
    return {"conv_id": conv_id, **counts, **digests, "fault": first_error}
