"""Parse and validate landed replies from a hosted language model."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.functions.text import strip
from quayside.operators.constraints import (
    Rules,
    filter_invalid,
    validate,
    not_null,
    filter_valid,
)
from quayside.operators.dedup import keep_latest
from quayside.operators.execution import with_expensive_column
from quayside.plans.responses import successful_body, has_bad_status
from quayside.plans.scoring import MAX_SCORE, MIN_SCORE

REPLY_ORDER = ("received_at", "reply_id")

TEXT_PATH = "$.candidates[0].content.parts[0].text"
CODE_FENCE = r"^```(?:json)?|```\z"


def _extract_payload(envelope: Column) -> Column:
    """Extract the first candidate's first text part, stripping outer whitespace and code fences."""
    text = js.string(F.try_variant_get(envelope, TEXT_PATH, "variant"))
    return strip(F.regexp_replace(strip(text), CODE_FENCE, ""))


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _string_or_empty(col_name: str) -> Column:
    return F.coalesce(js.string(F.col(col_name)), F.lit(""))


def _string_elements(col_name: str) -> Column:
    """Return only the string elements of a variant array, or an empty array for a non-array."""
    elements = F.transform(F.col(col_name).try_cast("array<variant>"), js.string)
    return F.coalesce(F.array_compact(elements), F.array())


def parse_replies(
    replies: DataFrame,
    schema: str = "",
    fields: dict[str, Column] | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Extract each reply's text as ``payload`` and validate that it is a single JSON object.

    The object may be wrapped in a code fence. It is parsed with ``schema`` into the temporary
    column ``said``, from which ``fields`` build the ``answer`` struct that ``rules`` validate.
    """
    payloads = with_expensive_column(
        replies, "payload", js.parse(successful_body(), "VARIANT", _extract_payload)
    )
    parsed = with_expensive_column(
        payloads, "said", js.parse("payload", f"STRUCT<{schema}>")
    )
    answer = _struct(fields or {})
    envelope_rules = {
        "bad_status": has_bad_status(),
        "no_text": F.isnull("payload"),
        "not_object": F.isnull("said"),
    }
    return validate(
        parsed.withColumn("answer", answer), envelope_rules | (rules or {})
    ).drop("said")


def scores(replies: DataFrame) -> DataFrame:
    """Parse and validate ``score`` replies. Only the score is required."""
    schema = "match_score INT, key_technologies VARIANT, fit_reasons VARIANT, action_item VARIANT"
    fields = {
        "match_score": F.col("said.match_score"),
        "technologies": _string_elements("said.key_technologies"),
        "fit_reasons": _string_or_empty("said.fit_reasons"),
        "action_item": _string_or_empty("said.action_item"),
    }
    in_range = F.col("answer.match_score").between(MIN_SCORE, MAX_SCORE)
    rules = {"bad_score": ~in_range.eqNullSafe(True)}
    return parse_replies(replies.filter("task = 'score'"), schema, fields, rules)


def tailorings(replies: DataFrame) -> DataFrame:
    """Parse and validate ``tailor`` replies. Summary, bullets and message are all required."""
    schema = """
        tailored_summary VARIANT, tailored_bullet_points VARIANT, outreach_message VARIANT,
        extracted_keywords VARIANT, top_tech_stack VARIANT, business_pain_points VARIANT"""
    wording_fields = {
        "summary": js.string(F.col("said.tailored_summary")),
        "bullets": js.strings(F.col("said.tailored_bullet_points")),
        "message": js.string(F.col("said.outreach_message")),
    }
    analysis_fields = {
        "keywords": F.array_join(_string_elements("said.extracted_keywords"), ", "),
        "top_stack": F.array_join(_string_elements("said.top_tech_stack"), ", "),
        "pain_points": _string_or_empty("said.business_pain_points"),
    }
    fields = {"wording": _struct(wording_fields), "analysis": _struct(analysis_fields)}
    rules = not_null(f"answer.wording.{name}" for name in wording_fields)
    return parse_replies(replies.filter("task = 'tailor'"), schema, fields, rules)


def reviews(replies: DataFrame) -> DataFrame:
    """Parse and validate ``review`` replies. Any JSON object is valid."""
    schema = "review_summary VARIANT, optimized_files VARIANT, readme_content VARIANT"
    fields = {
        "summary": js.string(F.col("said.review_summary")),
        "files": js.parse_entries(F.col("said.optimized_files"), js.string),
        "readme": _string_or_empty("said.readme_content"),
    }
    return parse_replies(replies.filter("task = 'review'"), schema, fields)


def with_usable_flag(replies: DataFrame) -> DataFrame:
    """Drop ``body`` and add a ``usable`` flag for whether each reply is valid for its task."""
    output_cols = [
        *replies.drop("body").columns,
        F.isnull("broken_rule").alias("usable"),
    ]
    task_replies = [
        parser(replies).select(*output_cols) for parser in (scores, tailorings, reviews)
    ]
    return reduce(DataFrame.union, task_replies)


def get_latest_answers(
    validated: DataFrame, subject_alias: str, answer_alias: str
) -> DataFrame:
    """Return the latest valid answer for each subject, using the given column aliases."""
    latest = keep_latest(filter_valid(validated), ["subject"], REPLY_ORDER)
    return latest.select(
        F.col("subject").alias(subject_alias), F.col("answer").alias(answer_alias)
    )


def get_rejected_replies(validated: DataFrame) -> DataFrame:
    """Return invalid replies in their raw form, with the rejection reason in ``outcome``."""
    return (
        filter_invalid(validated)
        .drop("payload", "answer")
        .withColumnRenamed("broken_rule", "outcome")
    )
