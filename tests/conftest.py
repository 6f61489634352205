import os
from pathlib import Path

import pytest

from tests import stores
from tests.comparison import get_query_plan
from tracktill import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        # AQE would otherwise coalesce tiny inputs into one partition, hiding cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to a generated store dataset with about 70,000 line items."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory):
    return stores.write_store(
        tmp_path_factory.mktemp("corner-shop"), **stores.corner_shop()
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return stores.write_store(tmp_path_factory.mktemp("messy"), **stores.messy())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return stores.write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_store(tmp_path_factory):
    """Return a factory that writes a store dataset from per-table rows and returns its path."""
    return lambda **tables: stores.write_store(
        tmp_path_factory.mktemp("store"), **tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(spark, settings, monkeypatch):
    """Capture the query plan of every subsequent write, with auto-broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        }
    )
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan_on_write(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_on_write))
    return plans
