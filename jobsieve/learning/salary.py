"""Impute missing salaries with a model trained on the few postings that disclose one."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.salary import is_plausible_salary
from jobsieve.learning.features import (
    is_holdout,
    get_training_rows,
    categorical_tokens,
    word_tokens,
)
from jobsieve.sources.scratch import materialize

# L2 regularization strength, as the number of pseudo-observations shrinking each weight to zero.
_PRIOR_ROWS = 0.5


def estimate_salaries(
    postings: DataFrame, n_buckets: int = 2**16, max_iter: int = 40
) -> DataFrame:
    """Return each posting's minimum salary `estimate` in lakhs and its disclosed value as `label`.

    Seniority, role and skills have multiplicative effects, so the model is a ridge regression on
    log salary. All words, companies and skills are hashed into `n_buckets` features; allow several
    buckets per distinct token. Estimates are clipped to the range of the training salaries.
    """
    label = F.when(is_plausible_salary(F.col("salary_min")), F.col("salary_min")).alias(
        "label"
    )
    categories = categorical_tokens("role", "company", "work_mode", "experience_min")
    tokens = F.concat(word_tokens("title", "title"), categories, "skills").alias(
        "tokens"
    )
    df = materialize(postings.select("job_id", label, is_holdout(), tokens))
    train_df = get_training_rows(df).select("tokens", F.log("label").alias("log_pay"))
    agg_exprs = (agg_fn("log_pay") for agg_fn in (F.count, F.min, F.max, F.stddev_pop))
    n_rows, min_log_pay, max_log_pay, stddev = train_df.agg(*agg_exprs).first()
    log_pay = F.lit(min_log_pay).cast("double")
    if min_log_pay != max_log_pay:
        # MLlib divides the penalty by the standard deviation of the labels.
        estimator = LinearRegression(
            labelCol="log_pay",
            solver="l-bfgs",
            maxIter=max_iter,
            regParam=_PRIOR_ROWS * stddev / n_rows,
            standardization=False,
        )
        vectorizer = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=n_buckets, binary=True
        )
        model = estimator.fit(vectorizer.transform(train_df))
        df = model.transform(vectorizer.transform(df))
        log_pay = F.least(
            F.greatest("prediction", F.lit(min_log_pay)), F.lit(max_log_pay)
        )
    return df.select("job_id", "label", "is_holdout", F.exp(log_pay).alias("estimate"))
