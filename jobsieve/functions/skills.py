"""Dictionary-based skill extraction.

Using `rlike` would scan each text once per pattern, so the cost would grow with the dictionary.
Instead, an Aho-Corasick automaton scans each text once for the literal substrings of all patterns,
and a regex runs only to verify a candidate whose literal was found.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARDS = re.compile(r"\\b|\.\*?")
_OTHER_SYNTAX = re.compile(r"[\\^$*+?|(){}\[\]]")


@dataclass(frozen=True)
class SkillPattern:
    """A Python regular expression that matches a skill in lowercased text."""

    pattern_id: int
    skill: str
    pattern: str


@dataclass(frozen=True)
class SkillDictionary:
    """Ordered skill patterns. Skills are matched independently, so matches may overlap."""

    patterns: tuple[SkillPattern, ...]

    def __post_init__(self) -> None:
        for entry in self.patterns:
            try:
                re.compile(entry.pattern)
            except re.error as error:
                raise ValueError(
                    f"bad pattern {entry.pattern!r} for {entry.skill}"
                ) from error

    @classmethod
    def of(cls, patterns_by_skill: Mapping[str, Sequence[str]]) -> "SkillDictionary":
        pairs = [
            (skill, pattern)
            for skill, group in patterns_by_skill.items()
            for pattern in group
        ]
        return cls(
            tuple(
                SkillPattern(pattern_id, *pair)
                for pattern_id, pair in enumerate(pairs, 1)
            )
        )

    @property
    def skills(self) -> list[str]:
        return list(dict.fromkeys(entry.skill for entry in self.patterns))

    def skills_in(self, text: Column | str) -> Column:
        """Return a non-null array of the distinct skills in the text, in dictionary order."""
        skills = self.skills
        index_by_skill = {skill: idx for idx, skill in enumerate(skills)}
        indexed_patterns = [
            (entry.pattern, index_by_skill[entry.skill]) for entry in self.patterns
        ]
        return _matches(
            text, indexed_patterns, pa.array(skills, pa.string()), "array<string>"
        )

    def patterns_in(self, text: Column | str) -> Column:
        """Return the individual matching patterns as structs of `pattern_id` and `skill`."""
        indexed_patterns = [
            (entry.pattern, idx) for idx, entry in enumerate(self.patterns)
        ]
        arrow_type = pa.struct({"pattern_id": pa.int64(), "skill": pa.string()})
        values = pa.array(
            [(entry.pattern_id, entry.skill) for entry in self.patterns], arrow_type
        )
        return _matches(
            text,
            indexed_patterns,
            values,
            "array<struct<pattern_id: bigint, skill: string>>",
        )


def extract_required_literals(pattern: str) -> list[str]:
    """Return the literals every match must contain, or [] if the pattern is too complex."""
    parts = [part for part in _WILDCARDS.split(pattern) if part]
    return [] if any(_OTHER_SYNTAX.search(part) for part in parts) else parts


def _matches(
    text: Column | str,
    indexed_patterns: list[tuple[str, int]],
    values: pa.Array,
    result_type: str,
) -> Column:
    """Return the elements of `values` at the indices paired with the matching patterns."""

    @F.arrow_udf(result_type)
    def match_dictionary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _build_matcher(indexed_patterns)
        for batch in batches:
            indices = pa.array(
                [matcher(doc) for doc in batch.to_pylist()], pa.list_(pa.int32())
            )
            yield pa.ListArray.from_arrays(indices.offsets, values.take(indices.values))

    return match_dictionary(text)


def _compile_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern, rewriting simple '.*' patterns with atomic groups to limit backtracking.

    'a.*b' would rescan a line from every 'a', so only the first occurrence of each part is tried.
    """
    if ".*" in pattern and extract_required_literals(pattern):
        return re.compile(
            "(?m)^" + "".join(f"(?>.*?{part})" for part in pattern.split(".*"))
        )
    return re.compile(pattern)


def _build_matcher(
    indexed_patterns: list[tuple[str, int]],
) -> Callable[[str | None], list[int]]:
    checks_by_literal = defaultdict(list)
    for pattern, idx in indexed_patterns:
        literal = max(extract_required_literals(pattern), key=len, default="")
        checks_by_literal[literal].append(
            (idx, None if literal == pattern else _compile_pattern(pattern).search)
        )
    automaton = ahocorasick.Automaton()
    for literal in filter(None, checks_by_literal):
        automaton.add_word(literal, literal)
    automaton.make_automaton()

    def find_matches(text: str | None) -> list[int]:
        if not text:
            return []
        text = text.lower()
        matched = (
            {literal for _, literal in automaton.iter(text)} if len(automaton) else ()
        )
        candidates = (
            check for literal in ("", *matched) for check in checks_by_literal[literal]
        )
        return sorted({idx for idx, verify in candidates if not verify or verify(text)})

    return find_matches
