"""Tests for the range join of URLs to rules, checked against brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterdeck.llm.url_rules import apply_url_rules, build_rule_table
from tests.llm.corpora import make_df

PAGE_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.org/x",
        "://",
        "http://",
        "http:///x",
        "HTTP://A.ORG/X",
        "http://É.org/",
        "http://a.org:80/x",
    ),
    *(
        "http://a.org?x/y",
        "http://a.org#/x",
        "http://a.org./x",
        "http://.org/x",
        "x?u=http://a.org/x://y",
    ),
    *("http://a.org/x\ny", "http://" + "a." * 5000 + "org/" + "x" * 50_000),
]


def brute_force(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(pattern), len(rule_host), verdict, pattern)
        for verdict, pattern in rules
        for rule_host in [pattern.partition("/")[0]]
        if f".{host}".endswith(f".{rule_host}")
        and path.startswith(pattern[len(rule_host) :])
    ]
    _, _, verdict, pattern = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, pattern, verdict


def random_host_and_path(rng):
    host = ".".join(
        [
            *rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(0, 3)),
            rng.choice(["org", "or", "com"]),
        ]
    )
    return host + rng.choice(
        ["", *["/" + "".join(rng.choices("x/é😀", k=rng.randint(0, 4)))] * 5]
    )


def test_handles_nested_rules_and_skewed_url_across_range_partitions(
    spark, without_broadcasts, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "11")
    monkeypatch.setattr("meterdeck.operators.running.MAX_ROWS_PER_WINDOW", 150)
    rng = random.Random(0)
    rules = [
        (rng.choice(["allow", "block"]), random_host_and_path(rng)) for _ in range(200)
    ]
    urls = [
        *(
            f"https://{random_host_and_path(rng)}{rng.choice(['', '?q=/x', '#x'])}"
            for _ in range(900)
        ),
        *EDGE_CASE_URLS,
    ]
    rows = [*enumerate(urls), *[(None, "http://a.org/x")] * 500]
    actual = apply_url_rules(
        make_df(spark, rows, PAGE_SCHEMA), build_rule_table(spark, rules)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, *brute_force(url, rules)) for page_id, url in rows
    )


def test_handles_conflicting_rules_null_fields_and_column_name_collisions(spark):
    rules = [("allow", "A.org", "/"), ("block", "a.org", "/"), ("allow", "b.org", None)]
    rules += [(None, "c.org", "/"), ("allow", None, "")]
    pages = make_df(
        spark, enumerate(["x://w.a.org/", "x://b.org", "x://c.org/"]), PAGE_SCHEMA
    )
    pages = pages.withColumns({"host": F.lit(1), "key": F.lit(2)})
    rules_df = make_df(spark, rules, "verdict string, host string, path string")
    assert sorted(
        apply_url_rules(
            pages, rules_df, default="block", keep=["page_id", "host", "key"]
        ).collect()
    ) == [
        (0, 2, "w.a.org", "/", "a.org/", "block"),
        (1, 2, "b.org", "", "b.org", "allow"),
        (2, 2, "c.org", "/", None, "block"),
    ]


@pytest.mark.parametrize(
    "urls, rules", [([], [("block", "org/")]), (["http://a.org/"], [])]
)
def test_handles_empty_pages_or_rules(spark, urls, rules):
    actual = apply_url_rules(
        make_df(spark, enumerate(urls), PAGE_SCHEMA), build_rule_table(spark, rules)
    ).collect()
    assert [(row.rule, row.verdict) for row in actual] == [(None, "allow")] * len(urls)
