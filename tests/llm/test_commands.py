import os

import pytest

from starmart.cli import EXIT_FAILURE
from starmart.llm import commands
from starmart.llm.compression_classifier import CompressionClassifier
from starmart.llm.queries import TOKENIZER_FILE
from starmart.llm.token_files import read_token_files
from starmart.llm.toxicity import ToxicityClassifier
from tests.building import column
from tests.comparing import assert_rows_equal


def run(*args) -> int:
    return commands.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command", commands.COMMANDS, ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command.__name__.replace("_", "-"), "--help")
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_tokenize_and_pack_produce_same_token_count_after_cleaning(
    spark, data_dir, tmp_path
):
    filtered, deduplicated, decontaminated, redacted, tokenized, packed = (
        tmp_path / name for name in "abcdef"
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    assert run("filter-quality", f"{data_dir}/documents.parquet", filtered) == 0
    assert run("deduplicate", filtered, deduplicated, "--max-distance", 3) == 0
    assert (
        run(
            "decontaminate",
            deduplicated,
            f"{data_dir}/benchmark.parquet",
            decontaminated,
            "--cut-spans",
        )
        == 0
    )
    assert [
        run("redact", decontaminated, redacted),
        run("redact", decontaminated, redacted),
    ] == [0, EXIT_FAILURE]
    assert run("tokenize", redacted, tokenizer_path, 1, tokenized) == 0
    assert run("pack", redacted, tokenizer_path, 1, packed, "--capacity", 512) == 0
    lengths = [len(ids) // 4 for ids in column(spark.read.parquet(str(packed)), "ids")]
    assert max(lengths) == 512
    assert sum(lengths) == sum(
        column(read_token_files(spark, str(tokenized)), "n_tokens")
    )


@pytest.mark.parametrize(
    ("kind", "classifier", "label"),
    [
        ("quality", CompressionClassifier, "quality"),
        ("toxicity", ToxicityClassifier, "toxic"),
    ],
)
def test_saved_classifier_scores_match_in_memory_model(
    spark, data_dir, tmp_path, folder, kind, classifier, label
):
    paths = [f"{data_dir}/{name}.parquet" for name in ("documents", "labels")]
    assert run(f"train-{kind}", *paths, tmp_path / "model") == 0
    assert run(f"score-{kind}", tmp_path / "model", paths[0], folder) == 0
    docs, labels = map(spark.read.parquet, paths)
    model = classifier.fit(docs, labels.withColumnRenamed(label, "label"))
    assert_rows_equal(spark.read.parquet(folder), model.score(docs).collect())


def test_rules_override_saved_url_filter(spark, data_dir, tmp_path, folder):
    pages_path = f"{data_dir}/pages.parquet"
    urls_path = str(tmp_path / "urls")
    model_path = tmp_path / "model"
    spark.read.parquet(pages_path).selectExpr(
        "url", "url LIKE '%.net/%' AS blocked"
    ).write.parquet(urls_path)
    assert run("train-urls", urls_path, model_path) == 0
    assert (
        run("judge-urls", model_path, pages_path, folder, "--block", "Example.org/")
        == 0
    )
    verdicts = (
        spark.read.parquet(folder)
        .selectExpr("right(host, 3)", "rule", "verdict")
        .distinct()
    )
    expected = [
        ("com", None, "allow"),
        ("net", None, "block"),
        ("org", "example.org/", "block"),
    ]
    assert_rows_equal(verdicts, expected)


def test_valid_conversations_end_with_assistant_turn(spark, data_dir, folder):
    assert (
        run("format-chat", f"{data_dir}/conversations.parquet", folder, "--valid-only")
        == 0
    )
    assert {row.segments[-1].text for row in spark.read.parquet(folder).collect()} == {
        "</s>"
    }
