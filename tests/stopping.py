"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, rand


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def inject_task_failure(df: DataFrame, fail_condition: Column) -> DataFrame:
    """Return the same rows, but fail any task that processes a row matching the condition."""
    return df.repartition(4).where(assert_true(~fail_condition | (rand() < 0)).isNull())


@contextmanager
def stopped_at(
    owner: object, name: str, once_done: bool = False, passing: int = 0
) -> Iterator[None]:
    """Patch the named function to simulate a crash, and assert that the block raises.

    The first `passing` calls run normally. The next one crashes before the function runs,
    or just after it if `once_done` is set.
    """
    original = getattr(owner, name)
    call_counter = count()

    def crash_wrapper(*args, **kwargs):
        if next(call_counter) < passing:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with patch.object(owner, name, crash_wrapper), pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped by the test"
    ):
        yield
