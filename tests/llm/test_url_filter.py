import random

import duckdb
import pytest
from pyspark.sql.functions import col, lit, struct

from fraudlens.llm import url_filter
from fraudlens.llm.queries import PAGE_VERDICTS_SQL, URL_RULES, page_verdicts
from fraudlens.llm.url_filter import apply_url_rules, url_rules
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
)

RULE_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.NET/en/1?q=/x#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/a", "example.net:80", "/a", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "x://É.example.com/de/\nhttp://org/fr/",
        "É.example.com",
        "/de/\nhttp://org/fr/",
        "example.com/de/",
        "block",
    ),
    ("http://a.example.org/fr/", "a.example.org", "/fr/", "org/fr/", "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judged(spark, urls, rules):
    return apply_url_rules(
        create_df(spark, [(url,) for url in urls], "url string"), rules
    )


def test_longest_matching_rule_takes_precedence(spark, either_scale):
    host, path = "a." * 50_000 + "net", "/b" * 50_000
    cases = [*CASES, CASES[0], (f"http://{host}{path}", host, path, "net/", "block")]
    assert_same_rows(
        judged(spark, [url for url, *_ in cases], url_rules(spark, URL_RULES)), cases
    )


@pytest.mark.parametrize(
    "blocks", [1, url_filter.MAX_BLOCKS], ids=["saturated filter", "roomy filter"]
)
def test_bloom_filter_false_positives_do_not_affect_result(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", blocks)
    rng = random.Random(5)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(min_labels - 1, 4)))

    rules = {
        generate_host_and_path(2): rng.choice(["allow", "block"]) for _ in range(300)
    }
    expected = []
    for host, path in (generate_host_and_path(1) for _ in range(500)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                longest and "".join(longest),
                rules.get(longest, "allow"),
            )
        )
    rules_df = create_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    assert_same_rows(judged(spark, [url for url, *_ in expected], rules_df), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries_df = spark.range(20_000).select(
        struct(col("id").cast("string"), lit("/")).alias("entry"), "id"
    )
    matched_df = entries_df.where(
        url_filter._build_bloom_filter(entries_df.where("id < 2000"))(col("entry"))
    )
    assert matched_df.where("id < 2000").count() == 2000
    assert matched_df.where("id >= 2000").count() < 180


def test_handles_conflicting_invalid_and_empty_rules(spark):
    rules = [
        ("A.org", "/", "allow"),
        ("a.org", "/", "block"),
        ("b.org", None, "block"),
        (None, "/", "block"),
    ]
    rules += [("", "", "block"), ("c.org", "/", None), ("c.org", "/", "maybe")]
    urls = ["x://a.org/", "x://b.org", "x://c.org/", None]
    result_df = judged(spark, urls, create_df(spark, rules, RULE_SCHEMA)).select(
        "url", "rule", "verdict"
    )
    assert_same_rows(
        result_df,
        zip(
            urls, ["a.org/", "b.org", None, None], ["block", "block", "allow", "allow"]
        ),
    )
    assert_same_rows(
        judged(spark, urls, url_rules(spark, [])).select("rule", "verdict"),
        [(None, "allow")] * 4,
    )


def test_page_verdicts_match_sql_without_python_udfs_or_hash_shuffle(spark, data_dir):
    result_df = page_verdicts(spark, data_dir)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    assert_matches_sql(result_df, connection, PAGE_VERDICTS_SQL)
    assert not [
        op
        for op in ("Python", "Arrow", "Pandas", "hashpartitioning")
        if op in get_physical_plan(result_df)
    ]
