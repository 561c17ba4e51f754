"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form an interval
in sort order. These intervals are either nested or disjoint, so a sweep over the sorted rules and URLs only needs
a stack of open intervals. The first sweep finds the rule hosts that match a URL's host, and the second finds the
longest matching rule path for each. Neither side is broadcast, so a blocklist can hold many millions of rules.

Only built-in DataFrame functions are used; no rows pass through Python.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdeck.llm.tasks import checkpoint_and_clean_shuffle
from meterdeck.operators.running import RunningAggregate
from meterdeck.sources.scratch import create_local_df

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_PREFIX_END_SENTINEL = b"\xff"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of `verdict`, `host` and `path` from rules such as `("block", "example.org/private/")`."""
    parts = [(verdict, *pattern.partition("/")) for verdict, pattern in rules]
    rows = [(verdict, host, slash + rest) for verdict, host, slash, rest in parts]
    return create_local_df(spark, rows, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Match each row's `url` against the rules and return the `keep` columns, `host`, `path`, `rule` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path follows it up to `?` or `#`. Both are empty if
    the URL is null or has no `://`. A rule matches its host and all subdomains if its path is a prefix of the URL path.
    The longest rule takes precedence, then the one with the longer host, then `block`. If no rule matches, `rule` is
    null and the verdict is `default`.

    Duplicate rows are preserved. A null rule path matches any path; rules without a host or a verdict are
    ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    passthrough_cols = [
        name for name in keep if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    page = F.struct(
        *passthrough_cols, _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = checkpoint_and_clean_shuffle(
        pages.select(page.alias("page"), F.monotonically_increasing_id().alias("row"))
    )

    rules = rules.where((F.col("host") != "") & F.col("verdict").isNotNull())
    rules = rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rules = checkpoint_and_clean_shuffle(rules.agg(F.max("verdict").alias("verdict")))
    host_key = _host_key(F.col("host"))
    rule_text = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_text).alias("length"), F.length("host").alias("host_length")
    )

    host_matches = with_matching_prefixes(
        urls.withColumn("key", _host_key(F.col("page.host"))),
        rules.select(host_key.alias("key")).distinct(),
    )
    exploded_hosts = host_matches.select(
        "row", "page", F.explode_outer("stack.key").alias("host_key")
    )
    path_matches = with_matching_prefixes(
        exploded_hosts.select(
            "row", "page", _path_key(F.col("host_key"), F.col("page.path")).alias("key")
        ),
        rules.select(
            _path_key(host_key, F.col("path")).alias("key"),
            precedence.alias("precedence"),
            rule_text.alias("rule"),
            "verdict",
        ),
    )
    longest_match = F.try_element_at("stack", F.lit(-1))
    best_matches = path_matches.groupBy("row").agg(
        F.first("page").alias("page"),
        F.max_by(longest_match, longest_match["precedence"]).alias("winner"),
    )
    return best_matches.select(
        "page.*",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add `stack`, an array of the `prefixes` rows whose `key` is a prefix of the row's `key`, shortest first.

    Prefixes must be distinct, and `row` must be unique among input rows with the same key. The stack has one slot per
    nesting depth. The sweep stores each prefix in its slot, where it stays active while keys start with it.
    The sweep runs over range partitions, each initialized with the slots carried over from earlier partitions.
    """
    key = F.col("key").cast("binary")
    starts = prefixes.select(
        key.alias("place"), F.lit(1).alias("step"), F.struct("*").alias("interval")
    )
    ends = prefixes.select(
        F.concat(key, F.lit(_PREFIX_END_SENTINEL)).alias("place"),
        F.lit(-1).alias("step"),
    )
    endpoints = starts.unionByName(ends, allowMissingColumns=True)
    intervals = checkpoint_and_clean_shuffle(
        RunningAggregate([], [F.col("place")], F.sum, {"depth": "step"})
        .over(endpoints)
        .where(F.col("step") == 1)
    )
    depths = range(1, (intervals.agg(F.max("depth")).first()[0] or 1) + 1)
    slots = {
        f"slot_{depth}": F.when(F.col("depth") == depth, F.col("interval"))
        for depth in depths
    }

    # A prefix has a null `row`, so it sorts before input rows with its key. `row` also lets a hot key span partitions.
    events = df.unionByName(
        intervals.withColumns(slots).select("interval.key", *slots),
        allowMissingColumns=True,
    )
    partitioned = checkpoint_and_clean_shuffle(
        events.repartitionByRange("key", "row").withColumn(
            "range", F.spark_partition_id()
        )
    )
    running_max = RunningAggregate(
        [], [F.col("key"), F.col("row")], F.max, {slot: slot for slot in slots}
    )
    forward_filled = running_max.over_slices(partitioned, F.col("range")).where(
        F.col("row").isNotNull()
    )
    stack = F.filter(
        F.array(*slots), lambda interval: F.col("key").startswith(interval["key"])
    )
    return forward_filled.select(*df.columns, stack.alias("stack"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Convert `www.example.org` to `org.example.www.`; the trailing dot prevents matches on a partial label."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit("/"), path)
