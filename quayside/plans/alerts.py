"""Alert messages for high-scoring listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.templates import render_template
from quayside.functions.text import escape_html
from quayside.plans.listings import with_technologies

OUTSTANDING_SCORE = 9

_DETAILS_TEMPLATE = "Fit: {fit_reasons}\nStack: {stack}\nAction: {action_item}\n"
PLAIN_TEMPLATE = (
    "{icon} {match_score}/10 {title} at {company}\n" + _DETAILS_TEMPLATE + "{link}"
)
HTML_TEMPLATE = (
    "<b>{icon} {match_score}/10 {title} at {company}</b>\n"
    + _DETAILS_TEMPLATE
    + '<a href="{link}">Open</a>'
)

# Default text for null message fields.
DEFAULTS = {
    "stack": "",
    "fit_reasons": "No reasons provided.",
    "action_item": "No action items.",
}

OUTBOX_SCHEMA = (
    "job_id STRING, match_score INT, plain STRING, html STRING, queued_at TIMESTAMP"
)

_FIELDS = ("icon", "match_score", "title", "company", "link", *DEFAULTS)


def render(
    listings: DataFrame,
    plain_template: str = PLAIN_TEMPLATE,
    html_template: str = HTML_TEMPLATE,
) -> DataFrame:
    """Add each listing's ``icon``, ``stack``, and its alert as ``plain`` text and as ``html``."""
    icon = F.when(F.col("match_score") >= OUTSTANDING_SCORE, "\N{FIRE}").otherwise(
        "\N{ROCKET}"
    )
    fields = {name: F.col(name).cast("string") for name in _FIELDS}
    escaped = {name: escape_html(value) for name, value in fields.items()}
    return (
        with_technologies(listings)
        .withColumns({"icon": icon, "stack": F.col("technologies")})
        .fillna(DEFAULTS)
        .withColumns(
            {
                "plain": render_template(plain_template, **fields),
                "html": render_template(html_template, **escaped),
            }
        )
    )


def build_outbox_messages(routed_listings: DataFrame) -> DataFrame:
    """Build one outbox row for each routed listing flagged as ``alerted``."""
    alerts = render(routed_listings.filter("alerted"))
    return alerts.selectExpr(
        "job_id", "match_score", "plain", "html", "updated_at AS queued_at"
    )
