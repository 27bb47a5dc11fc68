import os

import pytest

from starmart.runtime import CHECKPOINT_DIR, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory for TEST_SCALE, defaulting to the smallest scale factor."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def larger_data_dir():
    """Return a sample data directory with enough rows to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")
