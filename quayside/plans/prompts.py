"""Prompts for a hosted language model, as rows of ``task``, ``subject``, ``part`` and ``prompt``.

A request's full prompt is its parts concatenated in order. Only review prompts have multiple
parts, which keeps row size independent of corpus size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.templates import render_template
from quayside.plans.listings import IS_QUEUED
from quayside.sources.hosted_model import Task

PROFILE = "mid-level data engineer"
RULE = "reject senior and management roles"

SCORING_TEMPLATE = """\
Profile: {profile}
Rule: {rule}
Title: {title}
Company: {company}
Description:
{description}
Answer in JSON with match_score, key_technologies, fit_reasons and action_item."""

TAILORING_TEMPLATE = """\
Fit this CV to the listing below. Claim nothing that the CV does not support.
CV:
{master}
Company: {company}
Description:
{description}
Answer in JSON with company_name, extracted_keywords, top_tech_stack, business_pain_points,
tailored_summary, tailored_bullet_points and outreach_message."""

REVIEW_TEMPLATE = """\
Review the code folder {corpus}, whose files follow, and rewrite those that need it.
Answer in JSON with review_summary, optimized_files (path to new text) and readme_content.
"""

_STRING_SCHEMA = {"type": "string"}
_STRING_ARRAY_SCHEMA = {"type": "array", "items": _STRING_SCHEMA}

# Per-task settings: the answer's JSON Schema properties, temperature and maximum attempts.
TASKS = {
    "score": Task(
        {
            "match_score": {"type": "integer"},
            "key_technologies": _STRING_ARRAY_SCHEMA,
            "fit_reasons": _STRING_SCHEMA,
            "action_item": _STRING_SCHEMA,
        },
        temperature=0.1,
    ),
    "tailor": Task(
        {
            "company_name": _STRING_SCHEMA,
            "extracted_keywords": _STRING_ARRAY_SCHEMA,
            "top_tech_stack": _STRING_ARRAY_SCHEMA,
            "business_pain_points": _STRING_SCHEMA,
            "tailored_summary": _STRING_SCHEMA,
            "tailored_bullet_points": _STRING_ARRAY_SCHEMA,
            "outreach_message": _STRING_SCHEMA,
        },
        temperature=0.2,
    ),
    "review": Task(
        {
            "review_summary": _STRING_SCHEMA,
            "optimized_files": {
                "type": "object",
                "additionalProperties": _STRING_SCHEMA,
            },
            "readme_content": _STRING_SCHEMA,
        },
        max_attempts=1,
    ),
}


def _build_prompts(
    df: DataFrame, task: str, subject_col: str, prompt: Column, part: Column | int = 1
) -> DataFrame:
    prompts = df.select(F.lit(task), subject_col, F.lit(part).cast("bigint"), prompt)
    return prompts.toDF("task", "subject", "part", "prompt")


def _columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def build_scoring_prompts(
    listings: DataFrame,
    template: str = SCORING_TEMPLATE,
    profile: str = PROFILE,
    rule: str = RULE,
) -> DataFrame:
    """Build a prompt for each listing queued for scoring."""
    fields = _columns("title", "company", "description")
    prompt = render_template(
        template, profile=F.lit(profile), rule=F.lit(rule), **fields
    )
    return _build_prompts(listings.filter(IS_QUEUED), "score", "job_id", prompt)


def build_tailoring_prompts(
    requests: DataFrame, master_cv: DataFrame, template: str = TAILORING_TEMPLATE
) -> DataFrame:
    """Build a prompt for each tailoring request. The CV section is empty without a master CV."""
    requests_with_cv = requests.withColumn("master", master_cv.scalar())
    prompt = render_template(
        template, **_columns("master", "title", "company", "description")
    )
    return _build_prompts(requests_with_cv, "tailor", "job_id", prompt)


def build_review_prompts(
    bundle_parts: DataFrame, template: str = REVIEW_TEMPLATE
) -> DataFrame:
    """Build prompt parts from each corpus bundle, prepending the instructions to the first."""
    instructions = F.when(
        F.col("part") == 1, render_template(template, **_columns("corpus"))
    )
    prompt = F.concat_ws("", instructions, "bundle")
    return _build_prompts(bundle_parts, "review", "corpus", prompt, F.col("part"))


def build_requests(prompt_parts: DataFrame) -> DataFrame:
    """Return one row per request, with a ``prompt_hash`` that changes if any part changes."""
    return prompt_parts.groupBy("task", "subject").agg(
        F.bit_xor(F.xxhash64("part", "prompt")).alias("prompt_hash")
    )
