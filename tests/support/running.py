"""Helpers to create the test SparkSession and run many small Spark workloads concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanwatch.session import build_session


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a session tuned for tiny inputs. Not UTC, as results must not depend on time zone."""
    return build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.session.timeZone": "Europe/Stockholm",
            "spark.sql.shuffle.partitions": "8",
            "spark.broadcast.blockSize": "256k",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
                " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `work` with the parameters of each selected test that uses the requesting fixture.

    On tiny inputs Spark mostly plans and waits, so running cases concurrently is much faster.
    """
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            tuple(params.values()): pool.submit(work, **params) for params in param_sets
        }
    finally:
        pool.shutdown(cancel_futures=True)
