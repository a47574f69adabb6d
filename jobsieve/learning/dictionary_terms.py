"""Suggest tools and spelling variants that are missing from the skill dictionary.

Postings state requirements as lists: 'SQL, Tableau and Quillgrid'. An item that matches no pattern
but is usually adjacent to items that do is probably also a skill. For longer items such as
'experience with Quillgrid is a plus', the words surrounding the skill name are stripped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.skills import SkillDictionary, extract_required_literals
from jobsieve.functions.text import coalesce_empty, squeeze
from jobsieve.operators.tagging import best_text
from jobsieve.sources.scratch import materialize

_SENTENCE_END = r"(?U)[.!?\n](?:(?<=\n)|\s|\z)"
_LIST_SEPARATOR = "[,;:()]|(?<=/)"
_CONJUNCTIONS = (" and ", " or ")
_TERM = r"\A\p{L}[\p{L}\p{M}\p{N} &+#.-]*\z"

# Stop words that precede or follow a skill name and mark its boundaries.
_PREFIX_WORDS = "with|in|of|on|use|uses|using|know|like|as|including"
_SUFFIX_WORDS = (
    "is|are|will|would|for|to|at|required|preferred|experience|knowledge|skills"
)
_STOP_WORD = rf"(?:{_PREFIX_WORDS}|{_SUFFIX_WORDS})(?: |\z)"
_NAME = rf"(?:\b(?:{_PREFIX_WORDS}) |\A)(?!{_STOP_WORD})(.+?)(?= {_STOP_WORD}|\z)"

# Phrases such as 'must have' appear only at the start of a list, while skills also appear mid-list.
_MIN_INNER_SHARE = 0.1

# Z-score for a 95% confidence interval.
_Z_SCORE = 1.96

# Fuzzy matching against known terms allows at most one edit per this many characters.
_CHARS_PER_EDIT = 4


def suggest_terms(
    postings: DataFrame,
    dictionary: SkillDictionary,
    min_companies: int = 3,
    min_score: float = 0.4,
) -> DataFrame:
    """Return candidate terms for review, each with a `pattern` to add and an `example_job_id`.

    `score` is the Wilson lower bound on the fraction of the term's list mentions that are adjacent
    to a known skill. If the term fuzzy-matches a known skill, `kind` is 'spelling' and
    `related_skill` is that skill. Otherwise `kind` is 'new_skill' and `related_skill` is the most
    frequent adjacent skill. At least `min_companies` companies must mention a term, which filters
    out typos repeated through reposts.
    """
    mentions = _extract_list_terms(postings).withColumn(
        "near", dictionary.skills_in("around")
    )
    is_new_mention = F.zeroifnull("place") == 0
    company_stats = materialize(
        mentions.select("*", F.posexplode_outer("near").alias("place", "neighbour"))
        .groupBy("term", "neighbour", "company")
        .agg(
            F.count("neighbour").alias("n"),
            F.count_if(is_new_mention).alias("mentions"),
            F.count_if(is_new_mention & F.col("is_inner")).alias("inner"),
            F.min("job_id").alias("job_id"),
        )
    )
    neighbour_stats = company_stats.groupBy("term", "neighbour").agg(
        *(F.sum(name).alias(name) for name in ("n", "mentions", "inner")),
        F.min("job_id").alias("job_id"),
    )
    adjacent_mentions = F.when(F.isnotnull("neighbour"), F.col("mentions")).otherwise(0)
    term_stats = neighbour_stats.groupBy("term").agg(
        F.sum("mentions").alias("n_mentions"),
        F.sum("inner").alias("n_inner"),
        F.sum(adjacent_mentions).alias("n_beside_skill"),
        F.min(F.struct(-F.col("n"), "neighbour"))["neighbour"].alias("neighbour"),
        F.min("job_id").alias("example_job_id"),
    )
    companies = company_stats.groupBy("term").agg(
        F.count_distinct("company").alias("n_companies")
    )
    n_mentions = F.col("n_mentions")
    candidates = (
        term_stats.withColumn(
            "score", _wilson_lower_bound(F.col("n_beside_skill"), n_mentions)
        )
        .filter(
            (F.col("score") >= min_score)
            & (F.col("n_inner") >= _MIN_INNER_SHARE * n_mentions)
        )
        .join(
            companies.filter(F.col("n_companies") >= min_companies), "term", "left_semi"
        )
    )
    unmatched_terms = materialize(candidates).filter(
        F.size(dictionary.skills_in("term")) == 0
    )
    escaped_term = F.regexp_replace("term", r"[+.]", r"\\$0")
    end_boundary = F.when(F.col("term").rlike(r"[\p{L}\p{N}]\z"), r"\b").otherwise("")
    return _with_fuzzy_skill_match(unmatched_terms, dictionary).select(
        "term",
        F.when(F.isnull("respelled"), "new_skill").otherwise("spelling").alias("kind"),
        F.coalesce("respelled", "neighbour").alias("related_skill"),
        F.concat(F.lit(r"\b"), escaped_term, end_boundary).alias("pattern"),
        "n_mentions",
        "n_beside_skill",
        "score",
        "example_job_id",
    )


def _extract_list_terms(postings: DataFrame) -> DataFrame:
    """Extract each candidate `term`, with the adjacent list items of its sentence in `around`."""
    text = best_text()
    for conjunction in _CONJUNCTIONS:
        text = F.replace(text, F.lit(conjunction), F.lit(","))
    sentence = F.explode(F.split(text, _SENTENCE_END)).alias("text")
    sentences = postings.select(
        "job_id", coalesce_empty("company").alias("company"), sentence
    )
    prev_item = F.get("items", F.col("place") - 1)
    next_item = F.get("items", F.col("place") + 1)
    term, item_text = F.col("term"), F.col("wording")
    # Two letters before a slash are usually part of a compound name, as in 'PL/SQL' or 'CI/CD'.
    is_fragment = F.col("item").endswith("/") & (F.length(term) <= 2)
    is_inner = (prev_item.isNotNull() | ~item_text.startswith(term)) & (
        next_item.isNotNull() | ~item_text.endswith(term)
    )
    return (
        sentences.withColumn("items", F.split("text", _LIST_SEPARATOR))
        .select("*", F.posexplode_outer("items").alias("place", "item"))
        .filter(F.coalesce(prev_item, next_item).isNotNull())
        .withColumn("wording", squeeze(F.rtrim("item", F.lit("/"))))
        .withColumn("term", F.explode(F.regexp_extract_all(item_text, F.lit(_NAME))))
        .filter(term.rlike(_TERM))
        .select(
            "job_id",
            "company",
            "term",
            F.concat_ws("\n", prev_item, next_item).alias("around"),
            (is_inner & ~is_fragment).alias("is_inner"),
        )
    )


def _with_fuzzy_skill_match(terms: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Add `respelled`: the skill whose name or pattern fuzzy-matches the term, or null if none."""
    spellings = {
        (rule.skill, "".join(extract_required_literals(rule.pattern)))
        for rule in dictionary.patterns
    }
    spellings |= {(skill, skill) for skill in dictionary.skills}
    schema = pa.schema({"skill": pa.string(), "spelling": pa.string()})
    rows = [dict(zip(schema.names, pair)) for pair in spellings]
    lookup = terms.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
    lookup = lookup.agg(
        F.collect_list(F.struct(_normalize_term("spelling").alias("bare"), "skill"))
    ).scalar()
    distances = F.transform(
        "known",
        lambda x: F.struct(F.levenshtein("bare", x.bare).alias("edits"), x.skill),
    )
    is_fuzzy_match = F.col("nearest.edits") * _CHARS_PER_EDIT <= F.length("bare")
    return (
        terms.withColumns({"known": lookup, "bare": _normalize_term("term")})
        .withColumn(
            "nearest", F.array_min(distances).cast("struct<edits: int, skill: string>")
        )
        .withColumn("respelled", F.when(is_fuzzy_match, F.col("nearest.skill")))
    )


def _normalize_term(column: str) -> Column:
    return F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}&+#]", "")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * F.sqrt(successes * (1 - successes / trials) + _Z_SCORE**2 / 4)
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
