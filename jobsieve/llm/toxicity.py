"""A toxicity classifier: gradient-boosted trees on dense features, with isotonic calibration.

The lexicon is mined from the labelled texts, so it covers whatever languages they are in. Computing
features for those same texts would leak their labels, so the trees train on out-of-fold features:
each fold uses a variant of the lexicon built without that fold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm.batches import WorkerSingleton, apply_kernel, iter_sliced_batches
from jobsieve.llm.texts import sanitize_text
from jobsieve.llm.toxicity_features import (
    ABUSIVE,
    SUSPECT,
    UNLISTED,
    FeatureExtractor,
    count_terms,
)
from jobsieve.sources.scratch import materialize

# Common English insults and obscenities, treated as abusive regardless of the labels.
SEED_WORDS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dumbass",
        "fuck",
        "fucking",
        "idiot",
        "idiots",
    ),
    *("imbecile", "jerk", "moron", "morons", "scumbag", "shit", "stupid"),
)

# The lexicon is sent to every executor, so exceeding this size raises an error.
MAX_LEXICON_TERMS = 1_000_000

_FOLDS = 5
_FULL_LEXICON_FOLD = _FOLDS
_CALIBRATION_FOLD = 0
_TRAINING_ROWS_PER_TASK = 8192

# Minimum log-likelihood ratio against the base rate for a term to qualify for each tier.
_EVIDENCE_WEIGHTS = {ABUSIVE: 10.0, SUSPECT: 6.0}

# Isotonic calibration produces tied scores. Blend in this fraction of the raw score to break ties.
_RAW_SHARE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    tiers: np.ndarray
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    n_trees: int = 20,
    tree_depth: int = 3,
    seed_words: Sequence[str] = SEED_WORDS,
) -> ToxicityModel:
    """Train a model on the `text` of at most `sample_rows` labelled documents, sampled by hash.

    `labels` has `doc_id` and `toxic` columns. Null labels and ids are ignored, and a document with
    multiple labels is toxic if any of them is positive. If either class is missing, the model
    predicts only the base rate.
    """
    sample = materialize(_sample_labelled_documents(documents, labels, sample_rows))
    class_counts = np.zeros((_FOLDS, 2), int)
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts.sum(axis=0).all():
        return ToxicityModel([], np.empty((0, _FOLDS + 1), np.int8), base_rate)

    lexicon = _build_lexicon(sample, base_rate)
    lexicon |= {f"{word} ": [ABUSIVE] * (_FOLDS + 1) for word in seed_words}
    tiers = np.array(list(lexicon.values()), np.int8).reshape(-1, _FOLDS + 1)
    model = ToxicityModel(list(lexicon), tiers, base_rate)

    features = _feature_vector(documents.sparkSession, model, F.col("fold")).alias(
        "features"
    )
    # Boosting makes many passes over a small dataset, so use few partitions. Sort for determinism.
    featurized = materialize(
        sample.select("lot", "fold", "label", features)
        .repartition(int(-(-class_counts.sum() // _TRAINING_ROWS_PER_TASK)))
        .sortWithinPartitions("lot")
    )
    training_set = calibration_set = featurized
    if (
        class_counts[_CALIBRATION_FOLD].all()
        and np.delete(class_counts, _CALIBRATION_FOLD, 0).sum(axis=0).all()
    ):
        is_holdout = F.col("fold") == _CALIBRATION_FOLD
        training_set = featurized.filter(~is_holdout)
        calibration_set = featurized.filter(is_holdout)
    gbt_model = GBTClassifier(
        maxIter=n_trees,
        maxDepth=tree_depth,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=0,
    ).fit(training_set)
    # Most non-toxic texts share the same raw score, so aggregate by score before calibrating.
    score_stats = (
        _with_raw_score(gbt_model, calibration_set)
        .groupBy("raw")
        .agg(F.avg("label").alias("label"), F.count("*").alias("n"))
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="n", predictionCol="calibrated"
    )
    return replace(model, trees=gbt_model, calibration=isotonic.fit(score_stats))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` (toxicity probability) for every row, regardless of its id.

    The score depends only on `text`. Each text is processed whole, which takes tens of bytes of
    memory per input byte. Null text is treated as empty, and empty input returns no rows.
    """
    if model.trees is None:
        return documents.select("doc_id", F.lit(model.base_rate).alias("score"))
    features = _feature_vector(
        documents.sparkSession, model, F.lit(_FULL_LEXICON_FOLD)
    ).alias("features")
    raw_scores = _with_raw_score(model.trees, documents.select("doc_id", features))
    score = (1 - _RAW_SHARE) * F.col("calibrated") + _RAW_SHARE * F.col("raw")
    return model.calibration.transform(raw_scores).select(
        "doc_id", score.alias("score")
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(sample_rows)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "fold", F.pmod("lot", _FOLDS)
    )


def _build_lexicon(sample: DataFrame, base_rate: float) -> dict[str, list[int]]:
    """Map each lexicon term to its tiers: one per held-out fold, then one for the full sample."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text"):
            yield count_terms(batch["text"], batch["group"].to_numpy())

    def count_out_of_fold(fold: int, label: int) -> Column:
        groups = [
            2 * other_fold + label for other_fold in range(_FOLDS) if other_fold != fold
        ]
        return F.sum(F.when(F.col("group").isin(groups), F.col("texts")).otherwise(0))

    tier_columns = (
        _term_tier(count_out_of_fold(fold, 1), count_out_of_fold(fold, 0), base_rate)
        for fold in range(_FOLDS + 1)
    )
    lexicon = materialize(
        sample.select("text", (2 * F.col("fold") + F.col("label")).alias("group"))
        .mapInArrow(count_partition_terms, "term string, group long, texts long")
        .groupBy("term")
        .agg(F.array(*tier_columns).alias("tiers"))
        .filter(F.array_max("tiers") > UNLISTED)
    )
    if lexicon.count() > MAX_LEXICON_TERMS:
        raise ValueError(
            "the lexicon is too large to send to executors; lower sample_rows"
        )
    return dict(sorted(lexicon.collect()))


def _term_tier(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Assign a term's tier, requiring precision well above the base rate and significance."""
    precision = F.try_divide(n_toxic, n_toxic + n_clean)
    log_likelihood_ratio = n_toxic * F.ln(precision / base_rate) + F.zeroifnull(
        n_clean * F.ln((1 - precision) / (1 - base_rate))
    )
    is_predictive = precision >= (1 + base_rate) / 2
    return (
        F.when(
            is_predictive & (log_likelihood_ratio >= _EVIDENCE_WEIGHTS[ABUSIVE]),
            ABUSIVE,
        )
        .when(
            is_predictive & (log_likelihood_ratio >= _EVIDENCE_WEIGHTS[SUSPECT]),
            SUSPECT,
        )
        .otherwise(UNLISTED)
    )


def _feature_vector(
    spark: SparkSession, model: ToxicityModel, lexicon_variant: Column
) -> Column:
    shared_extractor = WorkerSingleton(
        spark, FeatureExtractor, model.terms, model.tiers
    )
    features = apply_kernel(
        lambda *columns: shared_extractor.get().features(*columns),
        "array<double>",
        sanitize_text(),
        lexicon_variant,
    )
    return array_to_vector(features)


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])
