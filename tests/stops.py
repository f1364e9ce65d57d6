"""Fault injection helpers that simulate node failures by interrupting jobs or dropping their shuffle output."""

import contextlib
import itertools
import threading
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark.sql import SparkSession


class SimulatedInterruption(Exception):
    pass


@contextlib.contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure just before the given call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedInterruption("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextlib.contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, at increasing intervals so that jobs can still finish."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for delay in itertools.count(0.3, 0.02):
            if stop_event.wait(delay):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
