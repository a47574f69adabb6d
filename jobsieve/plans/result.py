"""Result type returned by jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from jobsieve.sources.store import Store


@dataclass(frozen=True)
class JobResult:
    """A job's updated store, output rows and summary reports keyed by name."""

    store: Store
    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
