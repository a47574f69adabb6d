"""Role and spam classifiers that complement the rule-based labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import has_min_words
from jobsieve.learning.features import (
    is_holdout,
    get_training_rows,
    categorical_tokens,
    word_tokens,
)
from jobsieve.learning.naive_bayes import NaiveBayes
from jobsieve.rules import OTHER_ANALYST, SPAM

# Number of hashed features, independent of vocabulary size and label count.
HASH_BUCKETS = 2**18


def predict_roles(postings: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Return a `predicted_role` and its `confidence` for each posting with a description.

    The model is trained on description tokens, with the stored roles as labels. Postings with the
    fallback role get a null `label`, since they are the ones that need a prediction.
    """
    label = F.nullif("title_normalized", F.lit(OTHER_ANALYST)).alias("label")
    df = postings.filter(has_min_words("description_raw", 1)).select(
        "*", label, is_holdout()
    )
    token_cols = [word_tokens("description_raw")]
    role = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if model := NaiveBayes.fit(get_training_rows(df), token_cols, n_buckets):
        df = df.withColumn("chances", model.probabilities(token_cols, damping=0.25))
        confidence = F.array_max("chances")
        role = F.lit(model.classes)[
            F.array_position("chances", confidence).cast("int") - 1
        ]
    predictions = df.withColumns({"predicted_role": role, "confidence": confidence})
    return predictions.select(
        "job_id", "label", "is_holdout", "predicted_role", "confidence"
    )


def score_spam(postings: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Compute a `spam_score` for each posting, based on how much its text resembles flagged spam.

    A high score on an unflagged posting suggests an agency that the phrase lists do not cover.
    Strong damping prevents long descriptions from dominating the title and company features.
    """
    df = postings.select(
        "*", (F.col("data_quality_flag") == SPAM).alias("label"), is_holdout()
    )
    token_cols = [
        word_tokens("title", "title"),
        F.concat(word_tokens("company", "company"), categorical_tokens("company")),
        word_tokens("description_raw"),
    ]
    model = NaiveBayes.fit(get_training_rows(df), token_cols, n_buckets)
    score = F.lit(0.0)
    if model and True in model.classes:
        score = model.probabilities(token_cols, damping=0.5)[model.classes.index(True)]
    return df.select("job_id", "label", "is_holdout", score.alias("spam_score"))
