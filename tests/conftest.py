import os
from pathlib import Path

import pytest

from barwright.runtime.session import build_session
from barwright.runtime.sizing import ROWS_PER_TASK_SETTING
from barwright.tables.price_store import PriceStore
from tests.odd_market import write_empty_market, write_edge_case_market

# Forces small tables through the code paths for skewed keys and lookups too large to broadcast.
LARGE_SCALE_CONF = {
    ROWS_PER_TASK_SETTING: 8,
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_empty_market(tmp_path_factory.mktemp("empty_market"))


@pytest.fixture(params=["sample_market", "odd_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> PriceStore:
    return PriceStore(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(set_conf):
    for name, value in LARGE_SCALE_CONF.items():
        set_conf(name, value)
