"""Column expressions for listing and referrer URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that match the listing id in job board URLs, in priority order.
LISTING_ID_PATTERNS = (r"/view/[^0-9]*+([0-9]+)", r"currentJobId=([0-9]+)")


def without_query(link: Column | str) -> Column:
    """Strip the query string by truncating the URL at the first ``?``."""
    return F.substring_index(link, "?", 1)


def without_query_or_fragment(link: Column | str) -> Column:
    """Strip the URL's query string and fragment, which often contain PII."""
    return F.substring_index(without_query(link), "#", 1)


def listing_id(link: Column | str) -> Column:
    """Extract the listing id from a URL as a string, or return null if there is none."""
    matches = [F.regexp_extract(link, pattern, 1) for pattern in LISTING_ID_PATTERNS]
    return F.coalesce(*[F.nullif(digits, F.lit("")) for digits in matches])
