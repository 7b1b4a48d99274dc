"""Extract listings from crawled job board pages."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import markup
from quayside.functions.links import listing_id, without_query
from quayside.functions.text import strip
from quayside.operators.arrow import map_column, pickle_module_by_value
from quayside.operators.dedup import keep_earliest, keep_latest
from quayside.operators.execution import materialize

pickle_module_by_value(markup.__name__)

PAGE_LIMIT = 3

PAGE_ORDER = ("fetched_at", "fetch_id")
CARD_ORDER = (*PAGE_ORDER, "card_pos")

# Selectors for the job board's HTML. Each field's selectors are tried in order.
CARD_TAG = "li"
LINK_SELECTORS = ("a.base-card__full-link", "a.base-search-card__title-link")
TEXT_SELECTORS = {
    "title": ("h3.base-search-card__title",),
    "company": ("h4.base-search-card__subtitle", "a.hidden-nested-link"),
    "location": ("span.job-search-card__location",),
}
DESCRIPTION_SELECTORS = (
    "div.description__text",
    "div.show-more-less-html__markup",
    "section.description",
)

# Defaults for missing card fields. The location defaults to the country being searched.
CARD_DEFAULTS = {
    "title": "Unknown Title",
    "company": "Unknown Company",
    "location": "Israel",
}

LISTING_FIELDS = ("job_id", "title", "company", "link", "description")

_SEARCH_COLUMNS = ("run_id", "term", "page", *PAGE_ORDER)


def _successful_html() -> Column:
    return F.expr("if(status_code = 200, html, NULL)")


def filter_by_page_limit(pages: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Keep the fetches of each search's first ``page_limit`` pages, including failed ones."""
    searches = pages.filter("kind = 'search' AND term IS NOT NULL")
    return searches.filter(F.col("page").between(0, page_limit - 1))


def count_items(search_pages: DataFrame) -> DataFrame:
    """Count each search page's list items as ``n_li``, without a Python UDF."""
    tags = F.regexp_extract_all(_successful_html(), F.lit(markup.MARKUP_PATTERN), 2)
    items = F.filter(tags, lambda tag: F.lower(tag) == CARD_TAG)
    return search_pages.select(*_SEARCH_COLUMNS, F.array_size(items).alias("n_li"))


def parse_items(
    search_pages: DataFrame,
    link: Sequence[str] = LINK_SELECTORS,
    texts: Mapping[str, Sequence[str]] = TEXT_SELECTORS,
) -> DataFrame:
    """Replace each search page's HTML with its parsed list ``items`` and their count, ``n_li``."""
    html_pages = search_pages.select(*_SEARCH_COLUMNS, _successful_html().alias("html"))
    fields = ", ".join(f"{name}: STRING" for name in ["href", *texts])
    parse_html = partial(markup.read_items, tag=CARD_TAG, link=link, texts=texts)
    parsed = map_column(
        html_pages, "html", "items", f"ARRAY<STRUCT<{fields}>>", parse_html
    )
    return parsed.withColumn("n_li", F.array_size("items"))


def truncate_at_first_gap(search_pages: DataFrame) -> DataFrame:
    """Keep each search's pages before its first failed, empty or missing one.

    Only a page's latest fetch is used, so each window partition is bounded by the page limit.
    """
    non_empty = keep_latest(
        search_pages, ["run_id", "term", "page"], PAGE_ORDER
    ).filter("n_li > 0")
    rank = F.row_number().over(Window.partitionBy("run_id", "term").orderBy("page"))
    return non_empty.withColumn("rank", rank).filter("rank = page + 1").drop("rank")


def get_result_pages(pages: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return each search's parsed pages, up to the page limit or the first gap."""
    return truncate_at_first_gap(parse_items(filter_by_page_limit(pages, page_limit)))


def cards(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per list item whose link contains a listing id."""
    items = parsed_pages.select(
        "run_id", *PAGE_ORDER, F.posexplode("items").alias("card_pos", "item")
    )
    link = without_query("item.href")
    text_cols = [strip(f"item.{name}").alias(name) for name in CARD_DEFAULTS]
    fields = [listing_id(link).alias("job_id"), *text_cols, link.alias("link")]
    valid_cards = items.select("run_id", *CARD_ORDER, *fields).dropna(subset="job_id")
    return valid_cards.fillna(CARD_DEFAULTS)


def extract_all_cards(pages: DataFrame) -> DataFrame:
    """Extract cards from all successfully fetched search pages, ignoring page limits and gaps."""
    return cards(parse_items(pages.filter("kind = 'search' AND status_code = 200")))


def descriptions(
    pages: DataFrame, selectors: Sequence[str] = DESCRIPTION_SELECTORS
) -> DataFrame:
    """Extract the description from every successfully fetched detail page."""
    details = pages.filter("kind = 'detail' AND status_code = 200")
    details = details.select("run_id", "job_id", *PAGE_ORDER, "html")
    parse_html = partial(markup.read_text, selectors=selectors)
    texts = map_column(details, "html", "description", "STRING", parse_html)
    return texts.withColumn("description", strip("description"))


def get_detail_page_ids(pages: DataFrame) -> DataFrame:
    """Return the job ids with a detail page. Only these can be ingested and need a lookup."""
    return pages.filter("kind = 'detail'").select("job_id")


def find_new_listings(
    job_cards: DataFrame, job_descriptions: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the listings not yet stored, each from the first run that fetched its description.

    Cards and descriptions are deduplicated by run and listing before the join, so a listing that
    is promoted on every page does not cause skew.
    """
    join_keys = ["run_id", "job_id"]
    texts = keep_earliest(
        job_descriptions.filter("description <> ''"), join_keys, PAGE_ORDER
    )
    candidates = keep_earliest(job_cards, join_keys, CARD_ORDER).join(
        texts.drop(*PAGE_ORDER), join_keys
    )
    earliest = keep_earliest(
        candidates.select("run_id", *LISTING_FIELDS), ["job_id"], ["run_id"]
    )
    return earliest.join(stored, "job_id", "left_anti")


def ingest(
    pages: DataFrame, stored: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Parse the fetched pages and return the new listings, using ``find_new_listings``."""
    return find_new_listings(
        cards(get_result_pages(pages, page_limit)), descriptions(pages), stored
    )


def add_fallback_listings(
    ingested: DataFrame, pages: DataFrame, fallback: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add unseen ``fallback`` listings to the first run that yielded no new listings, if any.

    The ``origin`` column distinguishes crawled listings from fallback listings.
    """
    ingested = materialize(ingested)
    non_empty_runs = ingested.select("run_id").distinct()
    empty_runs = (
        pages.select("run_id").distinct().join(non_empty_runs, "run_id", "left_anti")
    )
    known_ids = stored.select("job_id").union(ingested.select("job_id"))
    new_fallback = (
        fallback.select(
            *LISTING_FIELDS, empty_runs.agg(F.min("run_id")).scalar().alias("run_id")
        )
        .filter("run_id IS NOT NULL")
        .join(known_ids, "job_id", "left_anti")
    )
    crawled = ingested.withColumn("origin", F.lit("crawl"))
    return crawled.unionByName(new_fallback.withColumn("origin", F.lit("standby")))


def get_latest_listings(pages: DataFrame) -> DataFrame:
    """Return each crawled listing's latest card, with its latest description or null."""
    texts = keep_latest(
        descriptions(pages).filter("description <> ''"), ["job_id"], PAGE_ORDER
    )
    latest_cards = keep_latest(extract_all_cards(pages), ["job_id"], CARD_ORDER)
    return latest_cards.join(texts, "job_id", "left").select(*LISTING_FIELDS)
