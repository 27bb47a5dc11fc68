"""Allow or block pages by URL, applying explicit rules first and falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to hosts that resemble labeled ones. Inference requires no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import ascii_lower, compute_once
from starmart.operators.shaping import constant_rows

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 16
L2_PENALTY = 1e-4
MAX_STEPS = 30


class Rule(NamedTuple):
    """Matches URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def named(cls, verdict: str, name: str) -> "Rule":
        host, slash, path = name.partition("/")
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlFilter:
    model: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, reg_param: float = L2_PENALTY) -> "UrlFilter":
        """Train on the ``url`` and ``blocked`` columns, ignoring rows with a null label.

        One synthetic URL per class, with no n-grams, keeps the fit well defined on empty input.
        """
        label = F.col("blocked").cast("double").alias("label")
        labeled_df = df.select(_extract_host_and_path(), label).dropna(subset="label")
        synthetic_rows = (
            {"host": "", "path": "", "label": blocked} for blocked in (0.0, 1.0)
        )
        train_df = labeled_df.unionByName(
            constant_rows(df.sparkSession, synthetic_rows)
        )
        stages = [
            HashingTF(
                numFeatures=HASH_BUCKETS,
                binary=True,
                inputCol="ngrams",
                outputCol="hashed",
            ),
            Normalizer(inputCol="hashed", outputCol="features"),
            LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=MAX_STEPS
            ),
        ]
        features_df = train_df.hint("rebalance").withColumn("ngrams", _ngrams())
        return cls(Pipeline(stages=stages).fit(features_df))

    @classmethod
    def load(cls, folder: str) -> "UrlFilter":
        return cls(PipelineModel.load(folder))

    def save(self, folder: str) -> None:
        self.model.save(folder)

    def judge(self, pages_df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
        score above 0.5 blocks the page. A URL that is null or lacks ``://`` gets an empty host and
        path and is scored by the intercept alone. Duplicate rows are preserved, other columns are
        ignored, and empty input returns no rows.
        """
        ranked = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
        )
        matches = (
            F.when(rule.fits(), F.lit([rule.name, rule.verdict])) for rule in ranked
        )
        match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
        urls_df = pages_df.select("page_id", _extract_host_and_path())
        scored_df = self.model.transform(
            urls_df.withColumn("ngrams", _ngrams())
        ).select(
            *urls_df.columns,
            compute_once(ruling=match, score=vector_to_array("probability")[1]),
        )
        model_verdict = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
        return scored_df.select(
            *urls_df.columns,
            F.col("ruling")[0].alias("rule"),
            F.coalesce(F.col("ruling")[1], model_verdict).alias("verdict"),
            F.col("score").alias("block_score"),
        )


def _extract_host_and_path() -> Column:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return compute_once(host=ascii_lower(host), path=path)


def _ngrams() -> Column:
    def extract_ngrams(prefix: str, text: Column) -> Column:
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.concat(F.lit(prefix), ngram)
        )

    # Pad the host and normalize separators so a word yields the same n-grams in any position.
    host = F.concat(F.lit("."), F.translate("host", "-_", ".."), F.lit("."))
    return F.concat(
        extract_ngrams("host ", host), extract_ngrams("path ", F.lower("path"))
    )
