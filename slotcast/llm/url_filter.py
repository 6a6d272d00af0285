"""Classify URLs with allow/block rules, falling back to a character n-gram model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from slotcast.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GRAM_SIZES = (3, 4, 5)
_HASHED_FEATURES = 1 << 16


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, with ties broken by longer host, then by rule order. If none matches, ``rule`` and
    ``verdict`` are null. Existing columns with these names are replaced.
    """
    host, path = col("host"), col("path")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        cases.append(when(matches, lit([rule.host + rule.path, rule.verdict])))
    best_match = coalesce(*cases, lit(None).cast("array<string>"))
    parsed = pages.withColumns(_parse_host_and_path())
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression, or the constant ``block_share`` if the training data had one class."""

    regression: LogisticRegressionModel | None
    block_share: float

    def score(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the ``url`` should be blocked."""
        if self.regression is None:
            return pages.withColumn("score", lit(self.block_share))
        scored = self.regression.transform(_with_features(pages.drop("score")))
        return scored.select(
            "page.*", vector_to_array(col("probability"))[1].alias("score")
        )


def fit(
    labelled_urls: DataFrame, max_examples: int = 20_000, reg_param: float = 1e-3
) -> UrlModel:
    """Fit a ``verdict`` classifier on hashed character n-grams of each ``url``'s host and path.

    At most ``max_examples`` distinct rows are sampled, in hash order. Rows with a null URL or a
    verdict other than allow or block are ignored. With no examples, every URL is allowed.
    """
    valid_rows = labelled_urls.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    candidates = valid_rows.select(
        "url", (col("verdict") == BLOCK).cast("double").alias("label")
    )
    candidates = candidates.distinct().orderBy(xxhash64("url"), "url", "label")
    examples = materialize(candidates.limit(max_examples))
    block_share = examples.agg(avg("label")).first()[0] or 0.0
    if block_share in (0.0, 1.0):
        return UrlModel(None, block_share)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    features = materialize(_with_features(examples).select("page.label", "features"))
    return UrlModel(estimator.fit(features), block_share)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`apply_rules` and add ``score``, using the model's verdict where no rule matches.

    Rows are processed independently: there is no shuffle, duplicates are preserved and empty input
    gives empty output. A null URL is scored as an empty host and path. Long URLs are not truncated.
    """
    predicted_verdict = when(col("score") >= block_threshold, BLOCK).otherwise(ALLOW)
    scored = model.score(apply_rules(pages, rules))
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _parse_host_and_path() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host = translate(regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _UPPER.lower())
    return {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}


def _with_features(pages: DataFrame) -> DataFrame:
    """Add ``features``, nesting the input columns in a ``page`` struct to avoid name collisions."""

    def ngrams(col_name: str) -> Column:
        padded = concat(lit("^"), col_name, lit("$"))
        patterns = (lit(f"(?s)(?=(.{{{size}}})).") for size in _GRAM_SIZES)
        matches = concat(
            *(regexp_extract_all(padded, pattern, 1) for pattern in patterns)
        )
        return transform(matches, lambda ngram: xxhash64(lit(col_name), ngram))

    url_parts = (column.alias(name) for name, column in _parse_host_and_path().items())
    parsed = pages.select(struct("*").alias("page"), *url_parts)
    hasher = HashingTF(
        inputCol="grams",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(
        parsed.withColumn("grams", concat(ngrams("host"), ngrams("path")))
    )
