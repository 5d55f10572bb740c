import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from buzzledger import limits
from buzzledger.jobs.monitor import Watch
from buzzledger.operators.lexicon import Lexicon
from buzzledger.profiles import INCREMENTAL
from buzzledger.session import build_session
from buzzledger.sources import cosmetics, schemas
from tests import awkward_archive
from tests.helpers import NOON, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test in one with a large offset and DST.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward_archive.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def watch(spark) -> Watch:
    brands = Lexicon(cosmetics.build_brand_rules(spark, "incremental"))
    sentiments = Lexicon(cosmetics.build_sentiment_rules(spark))
    runs_df = spark.createDataFrame(
        [(1, NOON, "b"), (3, NOON, "b")], schemas.CRAWL_RUNS
    )
    return Watch(
        INCREMENTAL, brands, sentiments, cosmetics.brand_display(spark), runs_df
    )


@pytest.fixture
def ledger(tmp_path) -> str:
    (tmp_path / "seen.txt").write_text("100\n")
    return str(tmp_path / "seen.txt")


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    overrides = {
        limits.MAX_GROUP_ROWS: 12,
        limits.MAX_INLINE_KEYWORDS: 2,
        limits.MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def computed() -> dict[tuple, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(request, computed) -> Callable:
    """Run ``compute(name)`` concurrently for all of a test's ``name`` values and return the current case's result.

    Small queries spend most of their time waiting on the scheduler, so concurrency makes the suite much faster.
    """

    def get_group_key(item) -> tuple:
        other_params = {
            key: value for key, value in item.callspec.params.items() if key != "name"
        }
        return (item.function, *sorted(other_params.items()))

    def run(compute: Callable):
        test = request.node
        if get_group_key(test) not in computed:
            test_cases = [
                item for item in request.session.items if item.function is test.function
            ]
            names = [
                item.callspec.params["name"]
                for item in test_cases
                if get_group_key(item) == get_group_key(test)
            ]
            with ThreadPoolExecutor(6) as pool:
                computed[get_group_key(test)] = {
                    name: pool.submit(compute, name) for name in names
                }
        return computed[get_group_key(test)][test.callspec.params["name"]].result()

    return run
