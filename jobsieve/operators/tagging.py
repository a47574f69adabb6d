"""Tags postings with skills and audits the skill dictionary against the posting text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.functions.skills import SkillDictionary
from jobsieve.functions.text import is_non_empty, coalesce_empty
from jobsieve.operators.cohort import is_clean
from jobsieve.rules import BOARD_SOURCE
from jobsieve.sources.dictionary import dictionary_table


def best_text() -> Column:
    """Return the full description, falling back to the snippet if it is null or empty.

    The title is deliberately excluded: 'MIS Analyst' is a role, not a requirement for MIS reporting.
    """
    return F.coalesce(
        F.nullif("description_full", F.lit("")), coalesce_empty("description_raw")
    )


def tag_postings(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Add the `skills` matched in `best_text`, their count `n_skills`, and the `text_source` used."""
    text_source = F.when(is_non_empty("description_full"), "full").otherwise("snippet")
    return postings.withColumns(
        {"text_source": text_source, "skills": dictionary.skills_in(best_text())}
    ).withColumn("n_skills", F.size("skills"))


def tag_new_postings(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Add `skills` at ingestion. Listing cards are short, so their tags and title are matched too."""
    card_text = F.concat_ws(" ", "skills_raw", "description_raw", "title")
    text = F.when(F.col("source") == BOARD_SOURCE, card_text).otherwise(
        F.col("description_raw")
    )
    return postings.withColumn("skills", dictionary.skills_in(text))


def explode_skills(tagged: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `skills`. A plain `explode` would make Spark rerun the matching in an inferred filter."""
    exploded = tagged.select(*columns, F.explode_outer("skills").alias("skill"))
    return exploded.filter(F.isnotnull("skill"))


def retag(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Return `job_id`, `text_source` and recomputed `skills` for every clean posting."""
    tagged = tag_postings(postings.filter(is_clean()), dictionary)
    return tagged.select("job_id", "text_source", "skills")


def replace_tags(tags: DataFrame, retagged: DataFrame) -> DataFrame:
    """Merge the output of `retag` into the tag table, replacing those postings' existing tags.

    Returns one row per posting and skill. `origin` is the text source, or 'kept' for postings that
    were not retagged. Existing tags keep their `id`; new tags have a null `id`.
    """
    deduplicated = tags.groupBy("job_id", "skill").agg(F.min("id").alias("id"))
    id_by_skill = F.map_from_entries(F.collect_list(F.struct("skill", "id")))
    joined = retagged.join(
        deduplicated.groupBy("job_id").agg(id_by_skill.alias("ids")), "job_id", "full"
    )
    return joined.select(
        "job_id",
        "ids",
        F.explode(F.coalesce("skills", F.map_keys("ids"))).alias("skill"),
        F.coalesce("text_source", F.lit("kept")).alias("origin"),
    ).select(F.try_element_at("ids", "skill").alias("id"), "job_id", "skill", "origin")


def retag_summary(retagged: DataFrame) -> DataFrame:
    """Summarize the output of `retag` in one row: counts by text source and tag coverage."""
    counts = retagged.agg(
        F.count("*").alias("n_clean"),
        F.count_if(F.col("text_source") == "full").alias("n_full"),
        F.count_if(F.col("text_source") == "snippet").alias("n_snippet"),
        coalesce_zero(F.sum(F.size("skills"))).alias("n_tags"),
        F.count_if(F.size("skills") > 0).alias("n_tagged"),
    )
    return counts.withColumn("pct_tagged", percent("n_tagged", "n_clean"))


def full_text_gain(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Measure the demand per skill that snippets miss, over clean postings that have a full text."""
    matches = postings.filter(is_clean() & is_non_empty("description_full")).select(
        dictionary.skills_in("description_raw").alias("snippet"),
        dictionary.skills_in("description_full").alias("full"),
    )
    in_snippet = F.array_contains("snippet", F.col("skill"))
    in_full = F.array_contains("full", F.col("skill"))
    counts = (
        matches.withColumn("skill", F.explode(F.array_union("snippet", "full")))
        .groupBy("skill")
        .agg(
            F.count_if(in_snippet).alias("n_snippet"),
            F.count_if(in_full).alias("n_full"),
            F.count_if(~in_snippet).alias("n_gained"),
            F.count_if(~in_full).alias("n_lost"),
        )
    )
    skills = (
        dictionary_table(postings.sparkSession, dictionary).select("skill").distinct()
    )
    all_skill_counts = skills.join(counts, "skill", "left").fillna(0)
    return all_skill_counts.withColumn("pct_hidden", percent("n_gained", "n_full"))


def audit_patterns(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Count matches in clean postings to find unused or redundant patterns and title false positives.

    Per pattern, `n_matched` counts matching texts, `n_sole` those where no other pattern finds the
    same skill, and `n_title_only` matching titles where the text does not mention the skill.
    """
    matches = postings.filter(is_clean()).select(
        dictionary.patterns_in(best_text()).alias("in_text"),
        dictionary.patterns_in("title").alias("in_title"),
    )
    hits = matches.select(
        F.col("in_text.skill").alias("text_skills"),
        F.posexplode(F.concat("in_text", "in_title")).alias("place", "hit"),
    )
    is_in_text = F.col("place") < F.size("text_skills")
    other_skills = F.array_remove("text_skills", F.col("hit.skill"))
    n_skill_matches = F.size("text_skills") - F.size(other_skills)
    counts = hits.groupBy(F.col("hit.pattern_id").alias("pattern_id")).agg(
        F.count_if(is_in_text).alias("n_matched"),
        F.count_if(is_in_text & (n_skill_matches == 1)).alias("n_sole"),
        F.count_if(n_skill_matches == 0).alias("n_title_only"),
    )
    patterns = dictionary_table(postings.sparkSession, dictionary)
    return patterns.join(counts, "pattern_id", "left").fillna(0)
