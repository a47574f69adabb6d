import os
from pathlib import Path

import pytest

from jobsieve.plans.setup import adopt_tables
from jobsieve.session import build_session, setting
from jobsieve.sources.dictionary import standard_dictionary
from jobsieve.sources.schemas import INPUT_SCHEMAS, POSTINGS, RUNS, TAGS
from tests.odd_rows import make_edge_case_tables
from tests.support import write_table

# Thousands of tiny jobs gain nothing from the optimizing JIT compiler or a concurrent GC.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    """The smallest sample dataset plus nulls, duplicates, hot keys and edge-case texts."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables(data_root / "sf0.001").items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, data_root, tmp_path_factory) -> str:
    """A dataset in which every table except the skill dictionary is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    patterns = make_edge_case_tables(data_root / "sf0.001")["skill_patterns"]
    for name in INPUT_SCHEMAS:
        write_table(
            output_dir / f"{name}.parquet",
            name,
            patterns if name == "skill_patterns" else [],
        )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dictionary():
    return standard_dictionary()


@pytest.fixture
def new_store(spark, odd_dir, tmp_path_factory):
    """A factory for stores seeded with the postings, tags and run log of the edge-case dataset."""
    paths = {name: f"{odd_dir}/{name}.parquet" for name in (POSTINGS, TAGS, RUNS)}
    return lambda: adopt_tables(spark, str(tmp_path_factory.mktemp("store")), paths)


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable auto-broadcast joins and lower the hot-key limit to force large-table code paths."""
    monkeypatch.setattr("jobsieve.operators.joins.MAX_HOT_KEYS", 20)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
