"""Load custom rules from a TOML file. Omitted settings keep their defaults.

    [quality]
    stale_days = 45
    agency_phrases = ["staffing", "manpower"]

    [pages]
    portal = "jobs.example"

    [reports]
    entry_level_words = ["intern", "junior"]
    domains = ["Supply Chain", "HR Analytics"]

    [[roles]]
    name = "Product Analyst"
    any_of = ["product analyst"]

    [skills]
    dbt = ['\\bdbt\\b']

`roles` take precedence over the standard roles. `skills` extend the standard dictionary and
override the patterns of any skill with the same name.
"""

import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path

from jobsieve.functions.skills import SkillDictionary
from jobsieve.rules import ROLES, LabelRule, PageRules, QualityRules, ReportRules
from jobsieve.sources.dictionary import STANDARD_SKILLS, standard_dictionary

_SECTIONS = {"quality", "pages", "reports", "roles", "skills"}
_STRING_TUPLE = tuple[str, ...]


@dataclass(frozen=True)
class Config:
    quality: QualityRules = QualityRules()
    pages: PageRules = PageRules()
    reports: ReportRules = ReportRules()
    roles: tuple[LabelRule, ...] = ROLES
    dictionary: SkillDictionary = field(default_factory=standard_dictionary)


DEFAULT_CONFIG = Config()


def load_config(path: Path) -> Config:
    """Load a TOML config, raising `ValueError` for unknown keys or values of the wrong type."""
    settings = tomllib.loads(path.read_text(encoding="utf-8"))
    if unknown := settings.keys() - _SECTIONS:
        raise ValueError(f"{path} has unknown sections: {', '.join(sorted(unknown))}")
    try:
        skills = settings.get("skills", {})
        return Config(
            _build(QualityRules, settings.get("quality", {})),
            _build(PageRules, settings.get("pages", {})),
            _build(ReportRules, settings.get("reports", {})),
            (*(_build(LabelRule, role) for role in settings.get("roles", ())), *ROLES),
            SkillDictionary.of(
                STANDARD_SKILLS
                | _validate_section(skills, dict.fromkeys(skills, _STRING_TUPLE))
            ),
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _build[Rules](rules_cls: type[Rules], section: dict) -> Rules:
    return rules_cls(
        **_validate_section(section, {f.name: f.type for f in fields(rules_cls)})
    )


def _validate_section(section: dict, expected_types: dict) -> dict:
    """Validate a section's keys and value types, converting lists to tuples.

    Without this check, a string passed instead of a list would be treated as a list of characters.
    """
    values = {}
    for key, value in section.items():
        if key not in expected_types:
            raise TypeError(f"{key} is none of {', '.join(expected_types)}")
        is_string_list = isinstance(value, list) and all(
            isinstance(item, str) for item in value
        )
        if expected_types[key] != (_STRING_TUPLE if is_string_list else type(value)):
            raise TypeError(f"{key} cannot be {value!r}")
        values[key] = tuple(value) if is_string_list else value
    return values
