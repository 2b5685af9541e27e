import pytest

from ebbwatch.operators.ordering import GROUP_LIMIT_SETTING
from ebbwatch.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_groups_above(configure):
    """Treat groups above a given row count as skewed, and disable AQE partition coalescing so they stay split."""
    return lambda max_rows: configure(
        {
            GROUP_LIMIT_SETTING: str(max_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, near-identical strings, extreme values and skewed keys."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables with the same schemas as the edge-case tables."""
    tables = {
        name: table.slice(0, 0)
        for name, table in builders.make_edge_case_tables().items()
    }
    return builders.write_tables(tmp_path_factory.mktemp("empty"), tables)
