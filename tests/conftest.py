"""Shared fixtures for the Spark session and the sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rentscope.plans.training.daily import train_and_register_model
from rentscope.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield the shared Spark session. Its time zone is deliberately far from UTC, as no result may depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(
    spark: SparkSession, tiny_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def trained_dir(
    spark: SparkSession, sample_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Run the daily training job on the sample tables, and return its output directory."""
    training_output_dir = str(tmp_path_factory.mktemp("trained"))
    train_and_register_model(spark, sample_tables, training_output_dir)
    return training_output_dir


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")
