import os

import pytest

from tiltbook.execution import session_settings
from tiltbook.operators.joins import HOT_KEY_ROWS, MAX_BROADCAST_ROWS
from tiltbook.operators.slicing import MIN_SLICE_ROWS
from tiltbook.session import get_local_session
from tiltbook.sources.files import RETENTION_SECONDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a fractional-hour offset and tiny Arrow batches expose code that depends on either setting.
    session = get_local_session(
        4,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def sliced(spark):
    """Split every key with more than a few rows into slices, simulating hot key handling at scale."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(MIN_SLICE_ROWS, "3")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.unset(MIN_SLICE_ROWS)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(params=["whole", "sliced"])
def whole_or_sliced(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture
def salted(spark):
    """Force salted joins: disable broadcasting of per-key tables and treat keys with more than a few rows as hot."""
    with session_settings(spark, {MAX_BROADCAST_ROWS: "0", HOT_KEY_ROWS: "2"}):
        yield


@pytest.fixture
def no_retention(spark):
    """Set retention to zero so that superseded table versions are deleted on the next write."""
    with session_settings(spark, {RETENTION_SECONDS: "0"}):
        yield
