from contextlib import contextmanager

import pytest

from orbitherm.session import build_session
from orbitherm.sources.storage import Version
from tests.awkward import write_edge_case_tables
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with daylight saving to catch time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def shared_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session", params=["awkward_dir", "shared_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_marker(monkeypatch):
    """Simulate a crash between writing a version under a given folder and marking it complete."""
    mark_complete = Version.mark_complete

    @contextmanager
    def inject_failure(folder: str):
        def mark_complete_or_fail(version: Version) -> None:
            if folder in version.path:
                raise InterruptedError(version.path)
            mark_complete(version)

        with monkeypatch.context() as patch:
            patch.setattr(Version, "mark_complete", mark_complete_or_fail)
            yield

    return inject_failure
