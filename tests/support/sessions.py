"""SparkSession setup, config overrides and concurrency helpers for tests."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession

from spend_outcomes.session import build_session

# Force small test tables through the code paths used for large and skewed data.
SMALL_GROUPS_CONF = {"spark.spendOutcomes.rowsPerGroup": "20"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(checkpoint_dir: str) -> SparkSession:
    """Start a local SparkSession, deliberately using a non-UTC time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Manaus",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def run_concurrently(
    run_query: Callable[..., DataFrame], queries: Iterable
) -> dict[object, Future]:
    """Run queries concurrently to completion, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda q: run_query(q).toArrow(), query)
            for query in queries
        }


def require_concurrent_calls(monkeypatch, *targets: tuple[object, str]) -> None:
    """Patch each (owner, name) function to wait on a shared barrier so sequential calls time out."""
    barrier = Barrier(len(targets), timeout=60)

    def call_after_barrier(func: Callable, *args):
        barrier.wait()
        return func(*args)

    for owner, name in targets:
        monkeypatch.setattr(
            owner, name, partial(call_after_barrier, getattr(owner, name))
        )
