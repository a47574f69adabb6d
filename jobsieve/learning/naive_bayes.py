"""Naive Bayes on hashed tokens, trained with a single count aggregation.

MLlib applies the same smoothing to every class, which favours majority classes on hashed text.
This implementation smooths each token's class distribution towards the class prior, so rare or
unseen tokens are uninformative.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.ranking import count_by

# The weight matrix (buckets x classes) is sent to every task, so exceeding this size is an error.
MAX_WEIGHTS = 2**24


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. `weights` holds each bucket's contribution to each class log-probability."""

    classes: list
    log_prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        token_cols: Sequence[Column],
        n_buckets: int,
        smoothing: float = 5,
    ) -> "NaiveBayes | None":
        """Fit a model that predicts `label` from token arrays. Return None for empty input."""
        max_classes = MAX_WEIGHTS // n_buckets
        class_counts = (
            count_by(train_df, "label")
            .orderBy("label")
            .limit(max_classes + 1)
            .toArrow()
        )
        if not class_counts.num_rows:
            return None
        if class_counts.num_rows > max_classes:
            raise ValueError(
                f"over {max_classes} different labels need a smaller n_buckets"
            )
        bucket = F.explode(
            F.concat(*(_hash_to_buckets(col, n_buckets) for col in token_cols))
        )
        observed = count_by(
            train_df.withColumn("bucket", bucket), "label", "bucket"
        ).toArrow()

        counts = np.zeros((n_buckets, class_counts.num_rows))
        counts[
            observed["bucket"], pc.index_in(observed["label"], class_counts["label"])
        ] = observed["n"]
        prior = class_counts["n"].to_numpy() / pc.sum(class_counts["n"]).as_py()
        posterior = (counts + smoothing * prior) / (
            counts.sum(axis=1, keepdims=True) + smoothing
        )
        weights = np.log(posterior / prior).astype(np.float32)
        return cls(class_counts["label"].to_pylist(), np.log(prior), weights)

    def probabilities(self, token_cols: Sequence[Column], damping: float) -> Column:
        """Return an array column of class probabilities, in the order of `classes`.

        Tokens within a text are strongly correlated, so each column's contribution is divided by
        its token count raised to the power of `damping`.
        """
        log_prior, weights = self.log_prior, self.weights

        @F.arrow_udf("array<double>")
        def predict_proba(*columns: pa.Array) -> pa.Array:
            scores = np.tile(log_prior, (len(columns[0]), 1))
            for column in columns:
                lengths = column.value_lengths().to_numpy()
                row_indices = np.repeat(np.arange(len(lengths)), lengths)
                token_weights = weights[column.flatten().to_numpy()].T
                sums = np.array(
                    [np.bincount(row_indices, w, len(lengths)) for w in token_weights]
                )
                scores += (sums / np.maximum(lengths, 1) ** damping).T
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
            offsets = np.arange(0, probs.size + 1, len(log_prior), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        return predict_proba(
            *(_hash_to_buckets(col, len(weights)) for col in token_cols)
        )


def _hash_to_buckets(tokens: Column, n_buckets: int) -> Column:
    return F.array_distinct(
        F.transform(tokens, lambda x: F.pmod(F.hash(x), F.lit(n_buckets)))
    )
