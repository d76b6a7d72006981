"""Fixtures shared by all tests."""

import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from nightfare.session import build_session
from tests.messy import write_messy_tables
from tests.support import assert_scalable_plan

# Skip the optimizing JIT compiler: its overhead outweighs the benefit on small test inputs.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Disable deadlines because contention with the Spark JVM occasionally slows individual examples.
hypothesis.settings.register_profile("beside spark", deadline=None)
hypothesis.settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def only_scalable_plans():
    """Assert that every DataFrame a test checkpoints, writes or collects via Arrow has a scalable plan."""

    def with_plan_check(method):
        def wrapper(df, *args):
            assert_scalable_plan(df)
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic extract of about a hundred hotels."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path to a small dataset with many nulls, NaNs, ties, duplicates and orphan keys."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder)
    return str(folder)
