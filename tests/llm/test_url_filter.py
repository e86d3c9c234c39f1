"""Test URL rules against hand-computed results and the model on held-out hosts. All URLs are synthetic."""

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, transform

from marketloom.llm import queries, url_filter
from marketloom.llm.url_filter import Rule, UrlModel
from tests.compare import sample_data
from tests.llm.corpora import count_by, make_words

URL_CASES = {
    "https://WWW.Example.NET/en/A?b=/c": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/english": ("example.net", "/english", "net/", "block"),
    "http://badexample.net/en/#x": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "ftp://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow"),
    "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
    "http://É.planet/DE/": ("É.planet", "/DE/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
}


def make_pages_df(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return df.withColumns(
        {
            name: lit(0)
            for name in ("host", "path", "rule", "verdict", "label", "features")
        }
    )


def test_parses_urls_and_applies_rules(spark):
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [*URL_CASES] * 2), UrlModel(-1.0), queries.URL_RULES
    )
    assert [row[1:5] for row in classified_df.collect()] == [*URL_CASES.values()] * 2


def test_tie_break_prefers_block_rule(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    assert (
        url_filter.classify_urls(
            make_pages_df(spark, ["http://a.org/ab"]), UrlModel(-1.0), rules
        )
        .first()
        .verdict
        == "block"
    )


def test_model_classifies_unseen_hosts(spark):
    keywords_by_label = {
        "block": ("casino", "pills", "jackpot"),
        "allow": ("library", "garden", "museum"),
    }
    rows = [
        (f"https://{word}{keywords_by_label[label][i % 3]}{i}.example/{word}", label)
        for i, word in enumerate(make_words(150, 1))
        for label in keywords_by_label
    ]
    train_df = spark.createDataFrame(
        rows[:200] + [(None, "allow"), ("x", None)], "url string, verdict string"
    )
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, dict(rows[200:])), url_filter.train_url_model(train_df)
    )
    assert [row.verdict for row in classified_df.collect()] == [
        label for _, label in rows[200:]
    ]


def test_scoring_and_training_use_same_hash_buckets(spark):
    ngrams_df = spark.range(1).select(
        url_filter.hash_ngrams(lit("é.example"), lit("/😀a")).alias("grams")
    )
    buckets = transform("grams", lambda ngram: pmod(F.hash(ngram), lit(1000))).alias(
        "buckets"
    )
    vectors_df = HashingTF(
        inputCol="grams", outputCol="vector", numFeatures=1000
    ).transform(ngrams_df)
    row = vectors_df.select("*", buckets).first()
    assert len(row.grams) == (9 + 8 + 7) + (3 + 2 + 1) and set(row.buckets) == set(
        row.vector.indices
    )


@pytest.mark.parametrize(
    "rows, verdict", [([], "allow"), ([("http://a/", "block")], "block")]
)
def test_too_few_labels_yield_constant_model(spark, rows, verdict):
    model = url_filter.train_url_model(
        spark.createDataFrame(rows, "url string, verdict string")
    )
    assert (
        url_filter.classify_urls(make_pages_df(spark, ["http://b/"]), model)
        .first()
        .verdict
        == verdict
    )
    assert url_filter.classify_urls(make_pages_df(spark, []), model).collect() == []


def test_report_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    report = queries.url_verdict_report(spark, sample_data("sf0.01"))
    report.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "html"))
    verdict_counts = count_by(report, "verdict")
    assert (
        verdict_counts.keys() == {("allow",), ("block",)}
        and verdict_counts.total() == 250
    )
