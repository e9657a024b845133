"""Evaluate URL allow and block rules as a sort-merge range join using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.counting import union_all
from spend_outcomes.operators.ordering import (
    with_ordered_id,
    with_cumulative_aggregates,
)
from spend_outcomes.storage.scratch import materialize_with_metric

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_SWEEP_ORDER = ["key", "event"]
_OPEN, _PROBE, _CLOSE = range(3)


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict, n_rules) for every row of ``pages``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has columns (host, path, verdict) and may be of any size. A rule matches its host and
    all subdomains if its path is a prefix of the URL's; ``n_rules`` counts the matching rules. The
    longest rule wins, with ties going to the longer host. If none matches, ``rule`` is null and the
    verdict is ``default``. A null rule path is treated as empty, rules without a host or a valid
    verdict are ignored, and block takes precedence when rules for the same host and path conflict.

    Duplicate rows and null ids are evaluated like any other row, and other columns are ignored.
    Empty input gives empty output.
    """
    bounds, maxima = materialize_with_metric(
        _build_rule_bounds(rules), F.array(F.max("depth"), F.max("n_labels"))
    )
    max_depth, max_labels = (value or 1 for value in maxima)
    events = union_all([bounds.drop("n_labels"), _build_probes(pages, max_labels)])
    stacks = _sweep(
        with_ordered_id(events, [*_SWEEP_ORDER, "page_id", "url"]), max_depth
    )
    page_matches = stacks.groupBy("page_id", "url").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best"),
        F.sum(F.size("stack")).alias("n_fits"),
        F.count_if("is_first").alias("copies"),
    )
    return page_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        _path().alias("path"),
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.expr("n_fits div copies AS n_rules"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_host() -> Column:
    return _ascii_lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _path() -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    """Encode ``www.example.org/en`` as ``org.example.www#/en``; no host or path contains ``#``."""
    return F.concat(F.array_join(labels, "."), F.lit("#"), path).cast("binary")


def _depth_delta() -> Column:
    return _PROBE - F.col("event")


def _build_rule_bounds(rules: DataFrame) -> DataFrame:
    """Return the open and close events of each rule's key range, with their nesting depth."""
    host, path = F.col("host"), F.col("path")
    deduplicated_rules = (
        rules.where((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    key = _build_sort_key(_reversed_labels(host), path)
    name = F.concat(host, path)
    rule = F.struct(
        F.length(name).alias("length"),
        F.length(host).alias("host_length"),
        name.alias("name"),
        "verdict",
    )
    is_open = F.col("event") == _OPEN
    bounds = deduplicated_rules.withColumn(
        "event", F.explode(F.lit([_OPEN, _CLOSE]))
    ).select(
        F.when(is_open, key)
        .otherwise(F.concat(key, F.lit(_UPPER_BOUND_SUFFIX)))
        .alias("key"),
        "event",
        F.when(is_open, rule).alias("rule"),
        F.size(_reversed_labels(host)).alias("n_labels"),
    )
    depth_agg = {"depth": (F.sum, _depth_delta())}
    return with_cumulative_aggregates(
        with_ordered_id(bounds, _SWEEP_ORDER), depth_agg
    ).drop("place")


def _build_probes(pages: DataFrame, max_labels: int) -> DataFrame:
    """Build a probe key for each page's host and parent domains of up to ``max_labels`` labels."""
    parsed = pages.select(
        "page_id",
        "url",
        _reversed_labels(_extract_host()).alias("labels"),
        _path().alias("path"),
    )
    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    return parsed.withColumn("n_labels", F.explode(label_counts)).select(
        "page_id",
        "url",
        _build_sort_key(F.slice("labels", 1, F.col("n_labels")), F.col("path")).alias(
            "key"
        ),
        F.lit(_PROBE).alias("event"),
        (F.col("n_labels") == 1).alias("is_first"),
    )


def _sweep(events: DataFrame, max_depth: int) -> DataFrame:
    """Return each probe with the stack of rules whose ranges contain its key, outermost first.

    Prefix ranges are either nested or disjoint, so slot d of the stack is the rule last opened at
    depth d, and the stack height is the number of open events minus the number of close events.
    """
    opened_rule = F.when(F.col("event") == _OPEN, F.struct("place", "rule"))
    slots = {
        f"slot_{depth}": (F.max, F.when(F.col("depth") == depth, opened_rule))
        for depth in range(1, max_depth + 1)
    }
    sweep_state = with_cumulative_aggregates(
        events, {"height": (F.sum, _depth_delta()), **slots}
    )
    stack = F.slice(F.array(*slots)["rule"], 1, F.col("height").cast("int"))
    return sweep_state.where(F.col("event") == _PROBE).select(
        "page_id", "url", "is_first", stack.alias("stack")
    )
