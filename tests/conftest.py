import os
import uuid
from contextlib import chdir
from pathlib import Path

import pytest

from basketwatch.session import build_session
from tests import awkward_tables
from tests.support import InputTables

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder beneath TEST_DATA_DIR on which whole jobs are tested",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that workers cannot import this package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root, request):
    """Return the directory of sample tables for the selected scale factor."""
    return str(data_root / request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small input tables that consist mostly of edge cases."""
    return awkward_tables.write(InputTables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path):
    """Provide an empty input directory for the test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the session's Hadoop file systems can resolve."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
