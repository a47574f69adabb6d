"""Cluster postings by required skills, regardless of job title."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.learning.features import fit_vectorizer
from jobsieve.operators.cohort import is_tagged, skill_sets
from jobsieve.operators.tagging import explode_skills
from jobsieve.sources.scratch import materialize


def cluster_skill_ecosystems(
    postings: DataFrame, k: int = 5, n_top: int = 3, max_iter: int = 15, seed: int = 1
) -> DataFrame:
    """Assign each tagged posting an `ecosystem` (0 to `k` - 1) and that cluster's `top_skills`.

    K-means runs on the distinct skill sets, weighted by posting count, to avoid rescanning the
    postings on every iteration.
    """
    tagged_df = postings.filter(is_tagged())
    skill_sets_df = materialize(skill_sets(tagged_df))
    if skill_sets_df.isEmpty():
        cluster_cols = (
            F.lit(0).alias("ecosystem"),
            F.col("skills").alias("top_skills"),
        )
        return tagged_df.select("job_id", "role", "n_skills", *cluster_cols)

    vectorizer = fit_vectorizer(skill_sets_df, "skills")
    estimator = KMeans(
        k=k, weightCol="n", predictionCol="ecosystem", maxIter=max_iter, seed=seed
    )
    model = estimator.fit(vectorizer.transform(skill_sets_df))
    skills_by_frequency = F.sort_array(F.collect_list(F.struct(-F.col("n"), "skill")))[
        "skill"
    ]
    # One row for each of the k clusters.
    top_skills_df = (
        explode_skills(
            model.transform(vectorizer.transform(skill_sets_df)), "ecosystem", "n"
        )
        .groupBy("ecosystem", "skill")
        .agg(F.sum("n").alias("n"))
        .groupBy("ecosystem")
        .agg(F.slice(skills_by_frequency, 1, n_top).alias("top_skills"))
    )
    clustered_df = model.transform(vectorizer.transform(tagged_df))
    return clustered_df.join(F.broadcast(top_skills_df), "ecosystem", "left").select(
        "job_id", "role", "n_skills", "ecosystem", "top_skills"
    )
