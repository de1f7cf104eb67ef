"""URL filter that applies explicit rules and falls back to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from setsearch.runtime import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_WIDTHS = (3, 4, 5)
_MAX_ITERATIONS = 1_000
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ``host`` (ASCII-lowercased) and ``path`` (without the query) that follow the first ``://``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}


@dataclass(frozen=True)
class UrlFilter:
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, labels_df: DataFrame, num_features: int = 1 << 16, reg_param: float = 1e-4
    ) -> UrlFilter:
        """Train on the rows of ``labels_df`` that have a ``url`` and a ``verdict`` of allow or block.

        Coefficients are constrained to be non-negative, so a URL is only blocked for n-grams it contains, and one that
        resembles nothing in a small training set is allowed. Rows are deduplicated before training. If either class is
        missing, every score is 0.
        """
        labels_df = (
            labels_df.where(col("verdict").isin(ALLOW, BLOCK))
            .select("url", "verdict")
            .dropna()
            .distinct()
        )
        label = (col("verdict") == BLOCK).cast("int")
        train_df = _with_features(
            labels_df.withColumns(parse_host_and_path(col("url"))), num_features
        )
        train_df = materialize(train_df.select("features", label.alias("label")))
        total_count, blocked_count = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if not 0 < blocked_count < total_count:
            return cls(None)
        model = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, num_features, [0.0] * num_features
            ),
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        ).fit(train_df.coalesce(1 + total_count // _EXAMPLES_PER_TASK))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError("the logistic regression did not converge")
        return cls(model)

    def judge(self, pages_df: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
        """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when
        its score exceeds 0.5 or it has no host. Duplicate rows are preserved, and no shuffle is required.
        """
        if len(rules) > MAX_RULES or any(
            rule.verdict not in (ALLOW, BLOCK) for rule in rules
        ):
            raise ValueError(
                f"give at most {MAX_RULES} rules, each of which allows or blocks"
            )
        url_parts = parse_host_and_path(col("url"))
        scored_df = self._scored(
            pages_df.select(
                "page_id", *(part.alias(name) for name, part in url_parts.items())
            )
        )

        host, path = col("host"), col("path")
        sorted_rules = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
        fallback = when((host == "") | (col("block_score") > 0.5), BLOCK).otherwise(
            ALLOW
        )
        name = coalesce(
            *(when(rule.fits(host, path), rule.name) for rule in sorted_rules),
            lit(None).cast("string"),
        )
        verdict = coalesce(
            *(when(rule.fits(host, path), rule.verdict) for rule in sorted_rules),
            fallback,
        )
        return scored_df.select(
            "page_id",
            host,
            path,
            name.alias("rule"),
            verdict.alias("verdict"),
            "block_score",
        )

    def _scored(self, urls_df: DataFrame) -> DataFrame:
        if self.model is None:
            return urls_df.withColumn("block_score", lit(0.0))
        scored_df = self.model.transform(
            _with_features(urls_df, self.model.numFeatures)
        )
        return scored_df.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )


def _with_features(urls_df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, an L2-normalized binary vector of hashed n-grams with separate host and path namespaces."""
    text_by_prefix = {
        "h": concat(lit("."), "host", lit("/")),
        "p": concat(lower("path"), lit("/")),
    }
    ngrams = [
        _ngrams(text, width, prefix)
        for prefix, text in text_by_prefix.items()
        for width in _NGRAM_WIDTHS
    ]
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="counts", numFeatures=num_features, binary=True
    )
    hashed_df = hashing_tf.transform(urls_df.withColumn("ngrams", concat(*ngrams)))
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed_df)


def _ngrams(text: Column, width: int, prefix: str) -> Column:
    overlapping_ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1)
    return transform(overlapping_ngrams, lambda ngram: concat(lit(prefix), ngram))
