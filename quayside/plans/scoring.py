"""Score and label listings by keyword. All keywords are matched as substrings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.templates import render_template

MIN_SCORE, MAX_SCORE = 1, 10


class Technology(NamedTuple):
    """A technology whose weight is added to the score once if any of its terms match."""

    label: str
    weight: int
    terms: tuple[str, ...]


# Technologies the candidate knows, and terms that mark a role as too senior.
TECHNOLOGIES = (
    Technology("Python", 2, ("python",)),
    Technology("dbt", 2, ("dbt",)),
    Technology("Airflow", 2, ("airflow",)),
    Technology("SQL/BigQuery", 1, ("bigquery", "sql")),
    Technology("Docker", 1, ("docker",)),
    Technology("PySpark", 1, ("spark",)),
)
SENIORITY_TERMS = (
    "senior",
    "lead",
    "staff",
    "architect",
    "principal",
    "manager",
    "head",
    "7 years",
    "8 years",
    "10 years",
    "7+",
    "8+",
    "10+",
)

# Keywords for CV tailoring in priority order, and the fallback stack used when none match.
VOCABULARY = (
    "dbt",
    "airflow",
    "bigquery",
    "pyspark",
    "pandas",
    "docker",
    "sql",
    "data modeling",
    "analytics engineering",
)
LOWER_CASE_NAMES = ("dbt",)
DEFAULT_STACK = "Python, SQL, dbt"
THEMES = ("airflow", "dbt")


@dataclass(frozen=True)
class ScoringRule:
    """Configuration for keyword scoring.

    The score is the sum of the matched technology weights, minus ``penalty`` if a penalty term
    matches, or plus ``bonus`` otherwise.
    """

    technologies: Sequence[Technology] = TECHNOLOGIES
    penalty_terms: Sequence[str] = SENIORITY_TERMS
    penalty: int = 3
    bonus: int = 2
    penalized_reason: str = (
        "The role reads as more senior than the profile. Shared tools: {stack}."
    )
    reason: str = "The level suits the profile. Shared tools: {stack}."
    penalized_action: str = "Pass on this one unless its level is open to discussion."
    action: str = "Apply with a CV that leads with the shared tools."


DEFAULT_RULE = ScoringRule()


def _contains_any(lowercase_col: str, terms: Sequence[str]) -> Column:
    return reduce(
        or_, [F.contains(lowercase_col, F.lit(term)) for term in terms], F.lit(False)
    )


def with_rating(listings: DataFrame, rule: ScoringRule = DEFAULT_RULE) -> DataFrame:
    """Add a ``rating`` struct: score, penalty flag, technologies, fit reasons and action item."""
    match_flags = {
        f"has_{index}": _contains_any("lowered", technology.terms)
        for index, technology in enumerate(rule.technologies)
    }
    technology_matches = list(zip(map(F.col, match_flags), rule.technologies))
    total_weight = sum(
        is_match.cast("int") * technology.weight
        for is_match, technology in technology_matches
    )
    labels = [
        F.when(is_match, technology.label)
        for is_match, technology in technology_matches
    ]
    stack = F.coalesce(F.nullif(F.concat_ws(", ", *labels), F.lit("")), F.lit("none"))

    def when_penalized(value: Column | str, otherwise: Column | str) -> Column:
        return F.when(F.col("penalized"), value).otherwise(otherwise)

    score = when_penalized(total_weight - rule.penalty, total_weight + rule.bonus)
    reasons = when_penalized(
        render_template(rule.penalized_reason, stack=stack),
        render_template(rule.reason, stack=stack),
    )
    rating = F.struct(
        clamp_score(score).alias("match_score"),
        "penalized",
        F.array_compact(F.array(*labels)).alias("technologies"),
        reasons.alias("fit_reasons"),
        when_penalized(rule.penalized_action, rule.action).alias("action_item"),
    )
    return (
        listings.withColumn(
            "lowered", F.lower(F.concat_ws(" ", "title", "description"))
        )
        .withColumns(
            {**match_flags, "penalized": _contains_any("lowered", rule.penalty_terms)}
        )
        .select(*listings.columns, rating.alias("rating"))
    )


def clamp_score(score: Column) -> Column:
    """Clamp a score between ``MIN_SCORE`` and ``MAX_SCORE``."""
    return F.greatest(F.lit(MIN_SCORE), F.least(F.lit(MAX_SCORE), score))


def with_keywords(
    listings: DataFrame,
    vocabulary: Sequence[str] = VOCABULARY,
    themes: Sequence[str] = THEMES,
    stack_size: int = 3,
) -> DataFrame:
    """Add each description's ``keywords``, ``top_stack`` (its top matches) and ``theme``."""

    def label_matches(terms: Sequence[str], labels: Sequence[str]) -> list[Column]:
        return [
            F.when(_contains_any("lowered", [term]), label)
            for term, label in zip(terms, labels)
        ]

    display_names = [
        term if term in LOWER_CASE_NAMES else term.capitalize() for term in vocabulary
    ]
    top_matches = F.slice(
        F.array_compact(F.array(*label_matches(vocabulary, display_names))),
        1,
        stack_size,
    )
    top_stack = F.coalesce(
        F.nullif(F.array_join(top_matches, ", "), F.lit("")), F.lit(DEFAULT_STACK)
    )
    return listings.withColumn("lowered", F.lower("description")).select(
        *listings.columns,
        F.concat_ws(", ", *label_matches(vocabulary, vocabulary)).alias("keywords"),
        top_stack.alias("top_stack"),
        F.coalesce(*label_matches(themes, themes), F.lit("general")).alias("theme"),
    )
