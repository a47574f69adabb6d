"""Feature extraction and holdout split helpers shared by the models."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import coalesce_empty

# One in this many postings is held out for evaluation: scored, but excluded from training.
HOLDOUT_EVERY = 5

# The vocabulary is sent to every task with the model, so exceeding this size raises an error.
MAX_VOCABULARY = 2**18


def is_holdout() -> Column:
    return (F.col("id") % HOLDOUT_EVERY == 0).alias("is_holdout")


def word_tokens(text: Column | str, prefix: str | None = None) -> Column:
    """Split text into lowercase alphabetic tokens. Use `prefix` to namespace them by field."""
    words = F.split(F.lower(coalesce_empty(text)), r"[^\p{L}\p{M}]+")
    return (
        F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))
        if prefix
        else words
    )


def categorical_tokens(*columns: str) -> Column:
    """Encode each column's value as a single token, treating null as its own category."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in columns)
    )


def fit_vectorizer(df: DataFrame, input_col: str) -> CountVectorizerModel:
    """Fit a vectorizer that encodes a token array column as a multi-hot `features` vector.

    Intended for bounded vocabularies such as skills and roles. Use feature hashing for unbounded
    ones such as companies.
    """
    distinct_rows = df.select(F.explode(input_col)).distinct().take(MAX_VOCABULARY + 1)
    if len(distinct_rows) > MAX_VOCABULARY:
        raise ValueError(
            f"{input_col} is no closed set: it has over {MAX_VOCABULARY} values"
        )
    vocabulary = sorted(row[0] for row in distinct_rows)
    return CountVectorizerModel.from_vocabulary(
        vocabulary, input_col, "features", binary=True
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return rows that have a non-null `label` and are not in the holdout set."""
    return df.filter(F.isnotnull("label") & ~F.col("is_holdout"))
