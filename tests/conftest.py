"""Fixtures shared by all tests."""

import os
from functools import cache, partial

import pytest

from basketlens.operators.clustering import dbscan, seeding, silhouette
from basketlens.operators.common import joins, ranking
from basketlens.operators.spatial import blocks, cells, index, ranges
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.session import build_session
from tests import shops

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession, using a time zone with historical DST transitions at midnight."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Asuncion",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a generated shop dataset with about a thousand customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small shop dataset with frequent data quality issues of every kind."""
    return shops.write_shop(
        tmp_path_factory.mktemp("messy"), **shops.generate_dirty_shop()
    )


@pytest.fixture(scope="session")
def corner_dir(tmp_path_factory) -> str:
    """Write a shop dataset of twelve transactions whose expected results were computed by hand."""
    return shops.write_shop(tmp_path_factory.mktemp("corner"), **shops.SMALL_SHOP)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a shop dataset with empty tables."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result_of(spark):
    """Return a query runner that caches results across tests by query and input directory."""
    return cache(lambda query, input_dir: query(spark, input_dir).toArrow())


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run a check on several cases concurrently, since small Spark jobs mostly wait. Failures report their case."""

    def run_case(check, case):
        try:
            return check(case)
        except Exception as exc:
            raise AssertionError(f"failed on {case}") from exc

    return lambda check, cases: run_concurrently(
        spark, *[partial(run_case, check, case) for case in cases]
    )


@pytest.fixture
def on_both_shops(side_by_side, data_dir, messy_dir):
    """Run a check on both the generated and the dirty dataset."""
    return lambda check: side_by_side(check, [data_dir, messy_dir])


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the per-task size limits, so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(index, "CELL_ROWS", 40)
    monkeypatch.setattr(cells, "LEAF_ROWS", 8)
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 1)
    monkeypatch.setattr(seeding, "DRAWS", (10, 25, 25))
    monkeypatch.setattr(blocks, "BLOCK_POINTS", 70)
    monkeypatch.setattr(ranges, "HELD_POINTS", 100)
    monkeypatch.setattr(silhouette, "HELD_POINTS", 100)
    monkeypatch.setattr(dbscan, "CROWDED_BOX", 5)
