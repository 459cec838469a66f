"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_session(
    cores: int = 8, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, the library uses the caller's session instead."""
    defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf = SparkConf().setAll(list({**defaults, **(conf_overrides or {})}.items()))
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerlight")
        .config(conf=conf)
        .getOrCreate()
    )


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply config overrides to the clone, so other jobs are unaffected."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        is_custom = not key.startswith("spark.") or key.startswith("spark.ledgerlight.")
        if initial_conf.get(key) != value and (
            is_custom or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so short jobs don't leave executors idle.

    Results are returned in input order. On failure, pending jobs are cancelled, running jobs
    are awaited, and the error is re-raised.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        # Wrap once per item: each job needs its own copy of the caller's job group and local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
