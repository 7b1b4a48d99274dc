"""Generate a tailored CV and outreach message for each hiring company."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sections import replace_sections
from quayside.functions.templates import render_template
from quayside.functions.text import decode_text, file_slug
from quayside.operators.dedup import keep_latest
from quayside.plans.scoring import with_keywords

MASTER_PATH = "master_cv.md"

# A company's most likely pain points, keyed by listing theme.
PAIN_POINTS = {
    "airflow": "Orchestration and scheduling.",
    "dbt": "Data modeling and warehouse cost.",
    "general": "Scaling and latency.",
}


class Templates(NamedTuple):
    """Fallback templates used when there is no model answer.

    Supported placeholders are ``company``, ``top_stack``, ``keywords`` and ``theme``.
    """

    summary: str = "Skilled in {top_stack}."
    bullets: tuple[str, ...] = ("Built data flows with {top_stack}.",)
    message: str = "Hello {company}, I work with {top_stack}."


DEFAULT_TEMPLATES = Templates()


def get_tailoring_requests(listings: DataFrame) -> DataFrame:
    """Return the latest listing with a description for each ``file_slug``.

    Multiple companies may share a slug.
    """
    with_slug = listings.withColumn("file_slug", file_slug("company"))
    with_description = with_slug.filter("description IS NOT NULL")
    return keep_latest(with_description, ["file_slug"], ["created_at", "job_id"])


def get_master_cv(files: DataFrame) -> DataFrame:
    """Return the text of the latest readable master CV as a DataFrame with at most one row."""
    candidates = files.filter((F.col("path") == MASTER_PATH) & F.isnotnull("content"))
    latest = candidates.orderBy(F.desc("modified_at"), F.desc("file_id")).limit(1)
    return latest.select(decode_text(F.col("content")).alias("master"))


def tailor(
    requests: DataFrame,
    answers: DataFrame,
    master_cv: DataFrame,
    templates: Templates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Build each request's CV and message from the model ``answer``, falling back to templates."""
    fields = {
        name: F.col(name) for name in ("company", "top_stack", "keywords", "theme")
    }
    fallback_wording = F.struct(
        render_template(templates.summary, **fields).alias("summary"),
        F.array(
            *[render_template(bullet, **fields) for bullet in templates.bullets]
        ).alias("bullets"),
        render_template(templates.message, **fields).alias("message"),
    )
    requests_with_wording = (
        with_keywords(requests)
        .join(answers, "job_id", "left")
        .withColumns(
            {
                "wording": F.coalesce("answer.wording", fallback_wording),
                "master": master_cv.scalar(),
            }
        )
        .filter("master IS NOT NULL")
    )
    cv = replace_sections(
        F.col("master"), F.col("wording.summary"), F.col("wording.bullets")
    )
    origin = F.expr("nvl2(answer, 'model', 'rules') AS origin")
    return requests_with_wording.select(
        "file_slug", "job_id", "company", origin, cv.alias("cv"), "wording.message"
    )


def analyse(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the keywords, top stack and pain points for each listing with a description.

    Uses the model's ``answer`` if there is one, otherwise falls back to keyword rules.
    """
    pain_points = F.coalesce(
        *[F.when(F.col("theme") == theme, text) for theme, text in PAIN_POINTS.items()]
    )
    fallback_analysis = F.struct(
        "keywords", "top_stack", pain_points.alias("pain_points")
    ).alias("by_rule")
    listings_with_keywords = with_keywords(listings.filter("description IS NOT NULL"))
    return (
        listings_with_keywords.select("job_id", "company", fallback_analysis)
        .join(answers.select("job_id", "answer.analysis"), "job_id", "left")
        .withColumn("chosen", F.coalesce("analysis", "by_rule"))
        .selectExpr(
            "job_id",
            "company",
            "nvl2(analysis, 'model', 'rules') AS origin",
            "chosen.*",
        )
    )
