"""Shared fixtures for the Spark session and input datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from parcelvault.operators.hot_keys import HOT_KEY_ROWS_SETTING
from parcelvault.session import build_session
from parcelvault.sources import files, sizes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a time zone with daylight saving to verify that results do not depend on the zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered() -> str:
    """Return the path to the realistic input dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["awkward", "delivered", "empty"])
def any_tables(request) -> str:
    """Parametrize a test over the edge-case, realistic and empty input folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(configure) -> int:
    """Lower the row count threshold for hot keys and return it."""
    threshold = 30
    configure({HOT_KEY_ROWS_SETTING: threshold})
    return threshold


@pytest.fixture(params=["small table", "large table", "large table and batch"])
def any_size(request, monkeypatch):
    """Parametrize a test over the size-based strategies for joining a batch to a stored table."""
    if request.param != "small table":
        monkeypatch.setattr(sizes, "LARGE_TABLE_BYTES", 0)
    if request.param == "large table and batch":
        monkeypatch.setattr(sizes, "MAX_BROADCAST_KEYS", 0)


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that fails commits to the named tables and expects the error."""

    @contextmanager
    def inject_commit_failure(*table_names: str):
        original_write_text = files.write_text

        def failing_write_text(spark, path: str, content: str) -> None:
            if any(f"/{name}/" in path for name in table_names):
                raise OSError("stopped by the test")
            original_write_text(spark, path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "write_text", failing_write_text)
            yield

    return inject_commit_failure
