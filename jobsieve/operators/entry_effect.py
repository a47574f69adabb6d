"""Estimates the effect of an entry-level title on skill count, controlling for role and company.

The model is least squares with role and company fixed effects. Company effects are absorbed rather
than dummy-encoded, leaving only within-company differences to fit. These are aggregated for each
pair of cells, where a cell is a (`role`, `is_entry`) combination, so the size of the final linear
system depends on the number of roles and not on the number of companies.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero
from jobsieve.operators.cohort import is_tagged
from jobsieve.operators.ranking import count_by
from jobsieve.sources.scratch import materialize

# Roles come from a short list of rules. The normal matrix grows quadratically with the role count.
MAX_ROLES = 500

_RESULT_SCHEMA = pa.schema(
    {"controls": "string", "n_postings": "int64", "dof": "int64"}
    | dict.fromkeys(("entry_effect", "std_error", "adj_r_squared"), "double")
)

# A residual sum of squares below this fraction of the variation is rounding error in a perfect fit.
_ROUNDING_TOLERANCE = 1e-13


class _WithinGroupStats(NamedTuple):
    """Sufficient statistics for a regression with one fixed effect per group."""

    n_postings: int
    n_groups: int
    # Sum of squared deviations within each group and cell, which no model can explain.
    pure_error: float
    contrasts: pa.Table

    def variation(self) -> float:
        return self.pure_error + self.contrasts["squares"].to_numpy().sum()


def estimate_entry_effect(market: DataFrame) -> DataFrame:
    """Fit `n_skills` of tagged postings with four sets of `controls`: none, role, company and both.

    `entry_effect` is the coefficient of an entry-level title. It and its `std_error` are null if
    the title is collinear with the controls. `dof` is the posting count minus the number of
    identifiable parameters. Company names are matched exactly, and nulls form a single group.
    Division by zero yields null.
    """
    tagged = market.filter(is_tagged())
    counts = materialize(count_by(tagged, "company", "role", "is_entry", "n_skills"))
    if counts.select("role").distinct().count() > MAX_ROLES:
        raise ValueError(
            f"over {MAX_ROLES} roles cannot be held equal; classify the titles first"
        )
    pooled_stats = _within_group_stats(counts.withColumn("group", F.lit(True)))
    company_stats = _within_group_stats(counts.withColumn("group", F.col("company")))
    variance = pooled_stats.variation() / max(pooled_stats.n_postings - 1, 1)
    fits = {
        "none": _fit(pooled_stats, variance, by_role=False),
        "role": _fit(pooled_stats, variance, by_role=True),
        "company": _fit(company_stats, variance, by_role=False),
        "role_and_company": _fit(company_stats, variance, by_role=True),
    }
    rows = [{"controls": controls, **fit} for controls, fit in fits.items()]
    return market.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _within_group_stats(counts: DataFrame) -> _WithinGroupStats:
    def build_contrast(cell: Column, other: Column) -> Column:
        return F.struct(
            cell["role"].alias("role"),
            other["role"].alias("other_role"),
            (cell["is_entry"].cast("int") - other["is_entry"].cast("int")).alias(
                "entry"
            ),
            (cell["n"] / F.col("n") * other["n"]).alias("weight"),
            (cell["mean"] - other["mean"]).alias("gap"),
        )

    def contrast_with_preceding(cell: Column, index: Column) -> Column:
        return F.transform(
            F.slice("kinds", 1, index), lambda other: build_contrast(cell, other)
        )

    sum_y, sum_y2 = (F.sum(F.col("n") * F.col("n_skills") ** power) for power in (1, 2))
    mean = sum_y / F.sum("n")
    cells = F.sort_array(F.collect_list(F.struct("role", "is_entry", "n", "mean")))
    groups = materialize(
        counts.groupBy("group", "role", "is_entry")
        .agg(
            F.sum("n").alias("n"),
            mean.alias("mean"),
            (sum_y2 - sum_y * mean).alias("error"),
        )
        .groupBy("group")
        .agg(F.sum("n").alias("n"), F.sum("error").alias("error"), cells.alias("kinds"))
    )
    weight, mean_diff = F.col("weight"), F.col("gap")
    contrasts = (
        groups.select(
            F.inline(F.flatten(F.transform("kinds", contrast_with_preceding)))
        )
        .groupBy("role", "other_role", "entry")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * mean_diff).alias("gaps"),
            F.sum(weight * mean_diff * mean_diff).alias("squares"),
        )
    )
    totals = groups.agg(
        coalesce_zero(F.sum("n")), F.count("*"), coalesce_zero(F.sum("error"))
    )
    return _WithinGroupStats(*totals.first(), contrasts.toArrow())


def _fit(stats: _WithinGroupStats, variance: float, by_role: bool) -> dict:
    """Solve the normal equations. Coefficient 0 is the entry effect; the rest are role effects."""
    *roles, entry, weights, weighted_diffs, _ = (
        col.to_numpy() for col in stats.contrasts.columns
    )
    role_names, role_idx = np.unique(np.concatenate(roles), return_inverse=True)
    coef_idx = np.vstack([np.zeros(len(entry), int), 1 + role_idx.reshape(2, -1)])
    role_differs = (coef_idx[1] != coef_idx[2]) * int(by_role)
    signs = np.array([entry, role_differs, -role_differs])
    n_coefs = 1 + len(role_names)

    def build_normal_matrix(weights: np.ndarray | int) -> np.ndarray:
        matrix = np.zeros((n_coefs, n_coefs))
        np.add.at(
            matrix, (coef_idx[:, None], coef_idx), signs[:, None] * signs * weights
        )
        return matrix

    # Identifiability does not depend on the weights, so compute the rank from small integers.
    unweighted_matrix = build_normal_matrix(1)
    rank = int(np.linalg.matrix_rank(unweighted_matrix))
    basis = np.linalg.eigh(unweighted_matrix).eigenvectors[:, n_coefs - rank :]
    inverse = (
        basis @ np.linalg.inv(basis.T @ build_normal_matrix(weights) @ basis) @ basis.T
    )
    moments = np.bincount(coef_idx.ravel(), (signs * weighted_diffs).ravel(), n_coefs)
    coefs = inverse @ moments

    residual_ss = stats.variation() - coefs @ moments
    if residual_ss < _ROUNDING_TOLERANCE * stats.variation():
        residual_ss = 0.0
    dof = stats.n_postings - stats.n_groups - rank
    is_identifiable = math.isclose(basis[0] @ basis[0], 1, abs_tol=1e-10)
    error_variance = residual_ss / dof if dof else None
    return {
        "n_postings": stats.n_postings,
        "dof": dof,
        "entry_effect": coefs[0] if is_identifiable else None,
        "std_error": (
            math.sqrt(error_variance * inverse[0, 0])
            if is_identifiable and dof
            else None
        ),
        "adj_r_squared": 1 - error_variance / variance if dof and variance else None,
    }
