"""Test concurrent execution of Spark actions."""

from __future__ import annotations

import time
from threading import Barrier

import pytest

from starloom.session import run_concurrently


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def get_job_group() -> str:
        start_barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_error_is_raised_after_other_actions_finish_so_cleanup_is_safe(spark):
    finished = []

    def slow_write() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_write)
    assert finished
