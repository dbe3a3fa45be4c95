"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import threading

import pytest

from tests.messy_registry import generate_messy_tables, write_tables
from twinsift.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kamchatka",
        # Allow extra stage retries: some tests drop shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = create_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(messy_rows, tmp_path_factory):
    return write_tables(messy_rows, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output, with exponential backoff so jobs can finish."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.3

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
