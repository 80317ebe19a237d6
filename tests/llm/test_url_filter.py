"""Tests for URL filter rules against a naive host suffix and path prefix matcher."""

import random

import duckdb
import pytest

from statloom.llm.queries import URL_RULES, url_verdicts
from statloom.llm.statements import URL_VERDICTS_SQL
from statloom.llm.url_filter import apply_url_rules
from tests.llm.support import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW pages AS SELECT * FROM '{sample_dir}/pages.parquet'"
        )
        assert_same_rows(
            url_verdicts(spark, sample_dir), connection.sql(URL_VERDICTS_SQL).fetchall()
        )


def test_edge_case_urls(spark, cluster_like):
    long_path = "/es/" + "x/" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://Example.ORG", "example.org", "", None, "allow"),
        (
            "http://É.example.org/en/15?a=/es/#x",
            "É.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        *[("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow")] * 2,
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://a.com?next=http://b.com/de/", "a.com", "", None, "allow"),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    urls_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected]), "rule", "verdict"
    )
    actual = apply_url_rules(
        urls_df, spark.createDataFrame(list(URL_RULES), RULE_SCHEMA)
    ).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        expected,
    )
    assert_columns_preserved(actual, "host")


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_many_rules_with_ties_and_colliding_prefixes(spark, cluster_like, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    expected = []
    for host, path in (generate_host_and_path(4, 6) for _ in range(500)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best and best[0] + best[1],
                best[2] if best else "block",
            )
        )
    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "allow"), ("a", "/", None), ("", "", "allow")], RULE_SCHEMA
    )
    urls_df = create_urls_df(spark, [row[0] for row in expected])
    assert_same_rows(
        apply_url_rules(urls_df, rules_df, "block", prefix_bytes), expected
    )


def test_empty_tables(spark):
    no_rules_df, one_rule_df = (
        spark.createDataFrame(rules, RULE_SCHEMA)
        for rules in ([], [("ORG", None, "block")])
    )
    assert apply_url_rules(create_urls_df(spark, []), one_rule_df).collect() == []
    assert (
        apply_url_rules(create_urls_df(spark, ["http://a.org"]), no_rules_df)
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(create_urls_df(spark, ["http://a.org"]), one_rule_df)
        .first()
        .verdict
        == "block"
    )
