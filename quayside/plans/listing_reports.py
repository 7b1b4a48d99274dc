"""Data quality checks and reports for the listing store and the crawls that populate it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.links import listing_id, without_query
from quayside.functions.text import file_slug, fold, repo_slug
from quayside.operators.joins import lookup_join
from quayside.plans import crawl, listings
from quayside.plans.scoring import DEFAULT_RULE, ScoringRule, with_rating


def compute_run_funnel(
    pages: DataFrame, result_pages: DataFrame, triaged: DataFrame
) -> DataFrame:
    """Count pages, cards, and ingested, scored and notified listings per crawl run.

    Listings already pending in the store are attributed to the first run, which picked them up.
    """
    funnel = pages.select("run_id").distinct()
    run_id = F.coalesce("run_id", pages.agg(F.min("run_id")).scalar())
    stages = (
        triaged.withColumn("owner", run_id)
        .groupBy("owner")
        .agg(*listings.stage_counts())
    )
    count_dfs = [
        result_pages.groupBy("run_id").agg(F.expr("count(*) AS n_pages")),
        crawl.cards(result_pages).groupBy("run_id").agg(F.expr("count(*) AS n_cards")),
        stages.withColumnRenamed("owner", "run_id"),
    ]
    for count_df in count_dfs:
        funnel = funnel.join(count_df, "run_id", "left")
    return funnel.fillna(0)


def compute_rule_agreement(
    stored: DataFrame, threshold: int, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Count listings per (stored score, rule score) pair and flag pairs with the same routing."""
    scored = stored.filter("match_score IS NOT NULL AND description <> ''")
    pair_counts = (
        with_rating(scored, rule)
        .selectExpr("match_score AS model_score", "rating.match_score AS rule_score")
        .groupBy("model_score", "rule_score")
        .agg(F.expr("count(*) AS n_listings"))
    )
    share = F.col("n_listings") / pair_counts.agg(F.sum("n_listings")).scalar()
    same_route = (F.col("model_score") >= threshold) == (
        F.col("rule_score") >= threshold
    )
    return pair_counts.withColumns({"share": share, "same_route": same_route})


def check_links(stored: DataFrame) -> DataFrame:
    """Strip each link's query string, extract its listing id, and compare that to ``job_id``."""
    links = stored.select(
        "job_id",
        without_query("link").alias("clean_link"),
        listing_id("link").alias("link_id"),
    )
    return links.withColumn("id_matches", F.equal_null("link_id", "job_id"))


def technology_demand(stored: DataFrame, threshold: int) -> DataFrame:
    """Compute listing, company and match counts and the mean score per technology."""
    technology = F.explode(F.array_distinct(F.transform("technology_list", fold)))
    return (
        listings.with_technologies(stored)
        .select("company", "match_score", technology.alias("technology"))
        .filter("technology <> ''")
        .groupBy("technology")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count(DISTINCT company) AS n_companies"),
            F.count_if(F.col("match_score") >= threshold).alias("n_matches"),
            F.expr("avg(match_score) AS mean_score"),
        )
    )


def company_slugs(stored: DataFrame) -> DataFrame:
    """Return each company's file and repository slugs, and the company count per file slug."""
    companies = (
        stored.groupBy("company")
        .agg(F.expr("count(*) AS n_listings"))
        .withColumns(
            {"file_slug": file_slug("company"), "repo_slug": repo_slug("company")}
        )
    )
    slug_counts = companies.groupBy("file_slug").agg(F.expr("count(*) AS n_sharing"))
    joined = lookup_join(companies, slug_counts, ["file_slug"])
    return joined.select("company", "file_slug", "repo_slug", "n_listings", "n_sharing")
