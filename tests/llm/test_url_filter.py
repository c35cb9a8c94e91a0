"""Tests for URL filtering. All URLs are fictitious."""

import re

import pytest
from pyspark.sql import functions as F

from chartloom.llm.url_filter import (
    _build_bloom_filter,
    _might_contain,
    classify_urls,
    create_url_rules,
)
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import collect_rows

URL_RULES = [
    ("com/", "allow"),
    ("HTTPS://Example.com/en/?from=http://list", "block"),
    ("www.example.com/en/", "allow"),
    ("org/abc", "block"),
    ("x.org/a", "allow"),
    ("both.net", "allow"),
    ("both.net", "block"),
    ("/no-host", "block"),
    (None, "block"),
    ("net/", None),
]
EXPECTED_DECISIONS = {
    "http://shop.com/x?y#z": ("shop.com", "/x", "com/", "allow"),
    "http://shop.com": ("shop.com", "", None, "allow"),
    "http://shop.com?q=/a": ("shop.com", "", None, "allow"),
    "https://M.EXAMPLE.com/en/1": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://É.org/abcd\n://b.com/": ("É.org", "/abcd\n://b.com/", "org/abc", "block"),
    "http://x.org/abc": ("x.org", "/abc", "x.org/a", "allow"),
    "http://both.net": ("both.net", "", "both.net", "block"),
    f"http://{'a.' * 9_999}net/{'b' * 99_999}": (
        f"{'a.' * 9_999}net",
        f"/{'b' * 99_999}",
        None,
        "allow",
    ),
    "file:///no-host": ("", "/no-host", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_classify_urls_returns_expected_decisions(crowded):
    pages_df = add_conflicting_columns(
        create_local_table(
            crowded, [(url,) for url in EXPECTED_DECISIONS] * 2, "url string"
        )
    )
    rows = collect_rows(
        classify_urls(
            pages_df,
            create_local_table(crowded, URL_RULES, "url string, verdict string"),
        )
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == EXPECTED_DECISIONS
    assert len(rows) == 2 * len(EXPECTED_DECISIONS)
    assert_conflicting_columns_preserved(rows, "host")


@pytest.mark.parametrize("max_filter_bytes", [64, 2**25])
def test_join_removes_bloom_filter_false_positives_without_python_udfs(
    spark, max_filter_bytes, capsys
):
    pages_df = spark.range(30_000).withColumn(
        "url", F.format_string("http://www.h%d.example/p/", "id")
    )
    rules_df = spark.range(0, 30_000, 3).select(
        F.format_string("h%d.example/p", "id"), F.lit("block")
    )
    classified_df = classify_urls(
        pages_df, rules_df.toDF("url", "verdict"), max_filter_bytes=max_filter_bytes
    )
    counts = classified_df.groupBy(F.col("id") % 3 == 0, "verdict").count().collect()
    assert sorted(counts) == [(False, "allow", 20_000), (True, "block", 10_000)]
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|AS blocks", capsys.readouterr().out
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).withColumn("rule", F.col("id").cast("string"))
    probe_df = keys_df.withColumn(
        "blocks", _build_bloom_filter(keys_df.where("id < 9600"), 300).scalar()
    )
    hits_df = probe_df.select(
        "id", _might_contain(F.col("blocks"), 300, F.col("rule")).alias("hit")
    ).where("hit")
    true_positives, false_positives = hits_df.agg(
        F.count_if(F.col("id") < 9_600), F.count_if(F.col("id") >= 9_600)
    ).first()
    assert true_positives == 9_600 and false_positives < 150


def test_handles_empty_rules_and_empty_input(spark):
    pages_df = create_local_table(spark, [("http://a.com/",)], "url string")
    unmatched_df = classify_urls(
        pages_df, create_url_rules(spark, {}), unlisted="block"
    )
    assert unmatched_df.select("rule", "verdict").collect() == [(None, "block")]
    assert (
        classify_urls(
            pages_df.limit(0), create_url_rules(spark, {"com/": "block"})
        ).collect()
        == []
    )
