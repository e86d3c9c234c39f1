"""URL filtering with explicit allow/block rules and a logistic regression fallback.

The model uses hashed character n-grams of the host and path, so it generalises to unseen hosts. Classification
is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm.corpus import ascii_lower, draw

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 15
MAX_EXAMPLES = 20_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path, such as 'example.org/en/'."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lowercase host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking, with an intercept and one weight per n-gram bucket."""

    intercept: float
    weights: tuple[float, ...] = (0.0,)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the block probability as a column expression, bucketing n-grams as ``HashingTF`` did in training."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        log_odds = aggregate(
            hash_ngrams(host, path),
            lit(self.intercept),
            lambda acc, ngram: acc
            + get(weights, pmod(F.hash(ngram), lit(len(self.weights)))),
        )
        return 1 / (1 + exp(-log_odds))


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first '://'; both are empty if it is missing."""
    url = coalesce(url.cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return [ascii_lower(host).alias("host"), path.alias("path")]


def hash_ngrams(host: Column, path: Column) -> Column:
    """Hash all character n-grams of the host and path, with boundary markers and a different salt for each part."""

    def hash_part_ngrams(part: Column, part_index: int, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), part, lit("$")), lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return transform(ngrams, lambda ngram: xxhash64(lit(part_index), ngram))

    return concat(
        *(
            hash_part_ngrams(part, i, size)
            for i, part in enumerate((host, path))
            for size in NGRAM_SIZES
        )
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the (name, verdict) of the longest matching rule, or null. Block rules take precedence on ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (url, verdict) for pages that match a rule, as training data to generalise the rules to similar URLs."""
    parsed = pages.select("url", *parse_host_and_path(col("url")))
    labelled = parsed.select(
        "url",
        match_longest_rule(col("host"), col("path"), rules)["verdict"].alias("verdict"),
    )
    return labelled.filter(col("verdict").isNotNull())


def train_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_buckets: int = BUCKETS,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Train the model on a hash-based sample of at most ``max_examples`` distinct (url, verdict) rows.

    Verdicts other than 'allow' or 'block' are ignored. If only one class is present, the model always
    predicts it; with no examples it allows everything.
    """
    distinct = (
        labelled.select("url", "verdict")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    sampled = draw(distinct, max_examples, "url", "verdict")
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    examples = materialize(sampled.select(*parse_host_and_path(col("url")), label))
    n_allowed, n_blocked = examples.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    if not (n_allowed and n_blocked):
        return UrlModel(math.log((n_blocked + 1) / (n_allowed + 1)))
    ngrams = examples.select(
        hash_ngrams(col("host"), col("path")).alias("grams"), "label"
    )
    features = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    ).transform(ngrams)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    ).fit(features)
    return UrlModel(
        model.intercept, tuple(model.coefficients.toArray().round(6).tolist())
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return page_id, host, path, the matching ``rule``, ``verdict`` and ``block_probability`` per (page_id, url) row.

    A matching rule sets the verdict; otherwise it is 'block' if the probability exceeds 0.5. A null URL is treated as
    an empty host and path. Rows are classified independently, so null and duplicate ids are preserved, and empty input
    yields an empty result. URLs are never truncated, and block rules take precedence among rules of equal length.
    """
    host, path = col("host"), col("path")
    scored = pages.select("page_id", *parse_host_and_path(col("url"))).withColumns(
        {
            "rule": match_longest_rule(host, path, rules),
            "block_probability": model.block_probability(host, path),
        }
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        host,
        path,
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )
