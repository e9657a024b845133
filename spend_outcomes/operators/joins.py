"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.counting import union_all
from spend_outcomes.settings import get_max_rows_per_group
from spend_outcomes.storage.scratch import materialize

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows,
# which is less than one task's share of a table with that many hot keys.
_MAX_SALTED_KEYS = 100_000
_MAX_SALTS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether a table's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is that of the files behind it, so ask this of stored or materialized tables.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` with a materialized ``lookup``; ``how`` is inner, left, semi or anti.

    A small enough lookup is broadcast to avoid shuffling the facts. Otherwise, a key that is hot on
    one side is salted across tasks, and the other side's rows for that key are replicated for each
    salt. For a semi or anti join, the lookup's join keys should be unique.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    hot_keys = _find_hot_keys(
        facts, lookup if how in ("inner", "left") else lookup.limit(0), keys
    )
    if hot_keys.isEmpty():
        return facts.join(lookup.hint("merge"), keys, how)

    left = _add_salt(facts, hot_keys, keys, own="fact", other="lookup")
    right = _add_salt(lookup, hot_keys, keys, own="lookup", other="fact")
    salt_cols = ["fact_salt", "lookup_salt"]
    joined = left.join(right.hint("merge"), [*keys, *salt_cols], how)
    if how == "left":
        # Drop unmatched replicas: a replicated fact row always matches, but not under every salt.
        joined = joined.where("NOT fact_copied OR lookup_copied IS NOT NULL")
    return joined.drop(*salt_cols, "fact_copied", "lookup_copied")


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its materialized aggregates, which hold each key's row count in ``count_col``.

    Equivalent to an inner or left ``join_lookup``, without the extra pass to find hot keys.
    """
    keys = list(keys)
    if fits_broadcast(aggregates):
        return df.join(F.broadcast(aggregates), keys, how)
    max_rows = get_max_rows_per_group(df.sparkSession)
    hot_keys = (
        aggregates.where(F.col(count_col) > max_rows)
        .orderBy(F.desc(count_col), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, F.ceil(F.col(count_col) / max_rows).cast("int").alias("salts"))
    )

    def with_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        return side_df.join(F.broadcast(hot_keys), keys, "left").selectExpr(
            *side_df.columns, salt_sql
        )

    left = with_salt(
        df, f"pmod(hash({', '.join(df.columns)}), coalesce(salts, 1)) AS salt"
    )
    right = with_salt(
        aggregates, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")


def build_report_grid(rows_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Cross join ``rows_df`` with ``columns_df`` to produce one row per report cell.

    Unless ``columns_df`` can be broadcast, ``rows_df`` is hashed into blocks and ``columns_df`` is
    replicated to each block, so that neither side has to fit on one machine.
    """
    num_blocks = int(rows_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(columns_df):
        num_blocks = 1
        columns_df = F.broadcast(columns_df)
    hashed = rows_df.withColumn(
        "block", F.pmod(F.hash(*rows_df.columns), F.lit(num_blocks))
    )
    replicated = columns_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return hashed.join(replicated, "block").drop("block")


def materialize_if_shuffled(joined: DataFrame, lookup: DataFrame) -> DataFrame:
    """Materialize a join with ``lookup`` if it shuffles; a broadcast join is cheaper to recompute."""
    return joined if fits_broadcast(lookup) else materialize(joined)


def _find_hot_keys(facts: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Return at most ``_MAX_SALTED_KEYS`` hot keys, with the number of salts each side needs."""
    max_rows = get_max_rows_per_group(facts.sparkSession)
    sides = {"fact": facts, "lookup": lookup}
    tagged_keys = union_all(
        df.selectExpr(*keys, f"'{side}' AS side") for side, df in sides.items()
    )
    salt_counts = {
        side: f"greatest(ceil(count_if(side = '{side}') / {max_rows}), 1)"
        for side in sides
    }
    return materialize(
        tagged_keys.groupBy(keys)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.expr(f"int(least({salt_counts[side]}, {_MAX_SALTS})) AS {side}_salts")
                for side in sides
            ),
        )
        .where("fact_salts > 1 OR lookup_salts > 1")
        .orderBy(F.desc("row_count"))
        .limit(_MAX_SALTED_KEYS)
        .drop("row_count")
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side, and replicate it for each of the other side's salts.

    A retried task reads the same input partition, so its rows get the same salt again. Null keys
    never match, so they can take any salt.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    own_salt_count = f"IF({has_null_key}, {_MAX_SALTS}, coalesce({own}_salts, 1))"
    other_salt_count = f"coalesce({other}_salts, 1)"
    return df.join(F.broadcast(hot_keys), keys, "left").selectExpr(
        *df.columns,
        f"pmod(spark_partition_id(), {own_salt_count}) AS {own}_salt",
        f"explode(sequence(0, {other_salt_count} - 1)) AS {other}_salt",
        f"{other_salt_count} > 1 AS {own}_copied",
    )
