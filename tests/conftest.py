import logging

import pytest

from fraudlens.jobs.cleaning import clean_table
from fraudlens.jobs.training import train_forest
from fraudlens.operators import ordering
from fraudlens.session import build_session
from fraudlens.sources.tables import table_path
from fraudlens.stores.registry import DEFAULT_MODEL, ModelRegistry
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST and a half-hour offset, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def cleaned(spark, data_dir, tmp_path_factory):
    """Path to the cleaned sample transactions."""
    target = str(tmp_path_factory.mktemp("tables") / "cleaned")
    clean_table(spark, table_path(data_dir, "transactions"), target)
    return target


@pytest.fixture(scope="session")
def trained(spark, cleaned, tmp_path_factory):
    """Path to a registry whose only version is a full-size random forest in Production. Tests must not modify it."""
    registry_path = str(tmp_path_factory.mktemp("registry"))
    train_forest(spark, cleaned, registry_path)
    return registry_path


@pytest.fixture(scope="session")
def forest(spark, trained):
    """The Production random forest, loaded from the ``trained`` registry."""
    registry = ModelRegistry(spark, trained)
    return registry.load(registry.resolve(DEFAULT_MODEL))


@pytest.fixture
def many_ranges(monkeypatch):
    """Force small inputs to be range-partitioned like a large table."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="fraudlens")
    return caplog
