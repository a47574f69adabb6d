"""Predict skills missing from truncated snippets, training on postings with recovered full text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.skills import SkillDictionary
from jobsieve.functions.text import is_non_empty
from jobsieve.learning.features import fit_vectorizer, is_holdout, categorical_tokens
from jobsieve.operators.cohort import is_clean
from jobsieve.operators.ranking import count_by
from jobsieve.sources.scratch import materialize


def predict_hidden_skills(
    postings: DataFrame, dictionary: SkillDictionary, max_iter: int = 15
) -> DataFrame:
    """Return each clean posting's top hidden skill as `predicted_skill`, with its `probability`.

    A skill is hidden if it appears in the full text but not in the snippet. A multinomial logistic
    regression models the distribution of hidden mentions over skills, given the role and the
    snippet's skills. An extra class represents postings with no hidden skills.
    """
    df = materialize(
        postings.filter(is_clean()).select(
            "job_id",
            F.sort_array(dictionary.skills_in("description_raw")).alias(
                "snippet_skills"
            ),
            is_non_empty("description_full").alias("has_label"),
            is_holdout(),
            "title_normalized",
            dictionary.skills_in("description_full").alias("full_skills"),
        )
    ).withColumn(
        "tokens", F.concat(categorical_tokens("title_normalized"), "snippet_skills")
    )
    skills = F.lit(dictionary.skills).cast("array<string>")
    hidden = F.array_except("full_skills", "snippet_skills")
    train_df = df.filter(F.col("has_label") & ~F.col("is_holdout"))
    mentions_per_posting = train_df.agg(
        F.avg(F.greatest(F.size(hidden), F.lit(1)))
    ).first()[0]
    top_candidate = F.lit(None).cast("struct<share: double, skill: string>")
    if mentions_per_posting and dictionary.skills:
        mentions = train_df.withColumn("skill", F.explode_outer(hidden))
        label = F.zeroifnull(F.array_position(skills, F.col("skill"))).alias("label")
        weighted_examples = materialize(count_by(mentions, "tokens", label))
        vectorizer = fit_vectorizer(weighted_examples, "tokens")
        estimator = LogisticRegression(
            family="multinomial", weightCol="n", regParam=0.003, maxIter=max_iter
        )
        model = estimator.fit(vectorizer.transform(weighted_examples))
        df = model.transform(vectorizer.transform(df))
        skill_probs = F.slice(vector_to_array("probability"), 2, len(dictionary.skills))
        scored_skills = F.arrays_zip(skill_probs.alias("share"), skills.alias("skill"))
        candidates = F.filter(
            scored_skills, lambda x: ~F.array_contains("snippet_skills", x.skill)
        )
        top_candidate = F.array_max(candidates)
    probability = F.least(F.zeroifnull("best.share") * mentions_per_posting, F.lit(1.0))
    return df.withColumn("best", top_candidate).select(
        "job_id",
        "snippet_skills",
        "has_label",
        "is_holdout",
        F.col("best.skill").alias("predicted_skill"),
        F.when(F.isnotnull("best"), probability).alias("probability"),
    )
