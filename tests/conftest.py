"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from agendario.operators.pairing import BLOCK_SETTING
from agendario.operators.quota import MAX_SCAN_ROWS_SETTING
from agendario.operators.timeline import MIN_SLICE_SETTING
from agendario.operators.vocabulary import INLINE_TERMS_SETTING
from agendario.session import build_session

# The tests run thousands of tiny jobs, where the optimizing JIT compiler costs more than it saves.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session in a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "agendario-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def scaled_out(spark):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    settings = {
        MIN_SLICE_SETTING: "1",
        MAX_SCAN_ROWS_SETTING: "10",
        INLINE_TERMS_SETTING: "1",
        BLOCK_SETTING: "1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@pytest.fixture
def stopped_at():
    """Return a context manager that injects a failure at the first method call matching ``when``."""

    @contextmanager
    def inject_failure(owner: type, method: str, when=lambda *args, **kwargs: True):
        original = getattr(owner, method)

        def maybe_fail(*args, **kwargs):
            if when(*args, **kwargs):
                raise SimulatedJobFailure("stopped for the test")
            return original(*args, **kwargs)

        with mock.patch.object(owner, method, maybe_fail):
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return inject_failure
