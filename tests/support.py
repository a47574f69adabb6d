"""Helpers for building small test tables and comparing results."""

import math
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.sources.files import HadoopPath
from jobsieve.sources.schemas import INPUT_SCHEMAS, STORE_SCHEMAS, to_ddl
from jobsieve.sources.store import Store

TODAY = date(2024, 3, 1)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing fields are set to null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_SCHEMAS[name])))
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate(
    spark, expression: Callable[[Column], Column], values: Iterable, dtype=pa.string()
):
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, dtype)}))
    return [row[0] for row in df.select(expression(df.value)).collect()]


def contents(store: Store) -> dict[str, list[str]]:
    """Return the rows of every store table as sorted strings for comparison."""
    return {
        name: sorted(map(repr, collect_rows(store.table(name))))
        for name in STORE_SCHEMAS
    }


@contextmanager
def stop_at_commit(number: int = 1, after: bool = False):
    """Inject a job failure immediately before or after the given commit number."""
    original_create = HadoopPath.create
    commit_counter = count(1)

    def failing_create(path: HadoopPath, text: str) -> bool:
        if next(commit_counter) != number:
            return original_create(path, text)
        if after:
            original_create(path, text)
        raise InterruptedError("stopped by the test")

    with patch.object(HadoopPath, "create", failing_create):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def recorded_work(spark):
    """Yield lists that are populated on exit with the block's Spark job IDs and physical plans."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    plans = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield job_ids, plans
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent = status_store.executionsList(
        max(0, status_store.executionsCount() - 200), 200
    )
    executions = map(recent.apply, range(recent.size()))
    plans += [
        e.physicalPlanDescription() for e in executions if e.description() == job_group
    ]


def get_exchange_columns(plans: Iterable[str]) -> set[str]:
    """Return the names of the columns that the plans shuffle or broadcast."""
    inputs = re.findall(r"\(\d+\) \w*Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        is_equal = left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
        assert is_equal, f"\n got {left}\nwant {right}"
    assert len(actual_rows) == len(expected_rows)


def make_words(n_words: int, prefix: str = "word") -> str:
    return " ".join(f"{prefix}{number}" for number in range(n_words))


def make_posting(number: int, **values) -> dict:
    """Build an analyst posting whose defaults pass every quality rule; `values` overrides them."""
    return {
        "id": number,
        "job_id": f"job{number:04d}",
        "title": f"Data Analyst {number}",
        "title_normalized": "Data Analyst",
        "company": f"Firm {number}",
        "description_raw": make_words(90, f"text{number}x"),
        "source": "api",
        "url": f"https://jobs.example/{number}",
        "date_posted": "2024-02-20",
        "date_scraped": date(2024, 2, 21),
        "data_quality_flag": "clean",
    } | values


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    normalized = [
        {key: _to_naive_utc(value) for key, value in sorted(row.items())}
        for row in rows
    ]
    return sorted(
        normalized, key=lambda row: [_sort_key(value) for value in row.values()]
    )


def _to_naive_utc(value):
    is_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value


def _sort_key(value) -> str:
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)
