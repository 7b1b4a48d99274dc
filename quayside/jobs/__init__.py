"""Batch entry points.

Each takes a session and the folder of the landed tables, and returns its result as a DataFrame.
Those with an ``out_dir`` argument also write tables beneath that folder. Without one they write
to a scratch folder that lasts as long as the session.
"""

from quayside.jobs.ads import (
    ad_rollup,
    ad_trend,
    ads_fact_load,
    ads_monthly_refresh,
    audit_ad_constraints,
    find_ad_orphans,
    flatten_ad_hierarchy,
    top_campaigns,
)
from quayside.jobs.documents import (
    build_review_workspaces,
    bundle_corpus,
    bundle_corpus_parts,
    extract_keywords,
    replace_sections,
    scan_corpus,
    tailor_documents,
    tailoring_analysis,
)
from quayside.jobs.events import (
    attribute_clicks_to_views,
    backfill_event_metrics,
    chart_reach_approx,
    chart_sessions_load,
    conversion_rates,
    event_quality_report,
    events_batch_load,
    events_private_export,
    product_click_report,
    segment_users,
)
from quayside.jobs.league import (
    audit_row_counts,
    audit_standings_constraints,
    current_standings,
    harmonize_standings,
    land_league_payloads,
    league_load_totals,
    league_run_metrics,
    league_standings,
    league_teams,
    master_team_ids,
    rank_standings,
    reconcile_providers,
    standings_by_city,
    standings_warehouse_load,
    suggest_team_aliases,
)
from quayside.jobs.learning import (
    cluster_users,
    learn_click_propensity,
    learn_match_score,
)
from quayside.jobs.listings import (
    apply_model_scores,
    check_listing_links,
    company_slugs,
    crawl_stage_counts,
    cut_search_pages,
    extract_cards,
    extract_descriptions,
    ingest_new_listings,
    lookup_listings,
    render_alerts,
    route_scored_listings,
    rule_model_agreement,
    score_listings,
    technology_demand,
    triage_listings,
    triage_totals,
    upsert_listings,
)
from quayside.jobs.model import (
    hosted_model_batch,
    parse_model_replies,
    render_model_prompts,
    render_scoring_prompts,
    settle_model_requests,
)
from quayside.jobs.operations import (
    append_telemetry_log,
    latency_percentiles_approx,
    provider_reliability,
    runtime_trend,
    split_responses,
    telemetry_report,
)
from quayside.jobs.prices import (
    asof_close_prices,
    audit_price_constraints,
    constant_currency_prices,
    currency_dimension,
    currency_performance,
    daily_price_fact_load,
    fx_rate_table,
    price_coverage_gaps,
    price_moves,
    price_report,
    price_report_selected,
    price_star_load,
    quote_prices_long,
    stock_dimension,
)
from quayside.jobs.users import country_order_amounts, country_orders, users_csv_load
from quayside.jobs.warehouse import publish_warehouse_tables

__all__ = [
    "ad_rollup",
    "ad_trend",
    "ads_fact_load",
    "ads_monthly_refresh",
    "append_telemetry_log",
    "apply_model_scores",
    "asof_close_prices",
    "attribute_clicks_to_views",
    "audit_ad_constraints",
    "audit_price_constraints",
    "audit_row_counts",
    "audit_standings_constraints",
    "backfill_event_metrics",
    "build_review_workspaces",
    "bundle_corpus",
    "bundle_corpus_parts",
    "chart_reach_approx",
    "chart_sessions_load",
    "check_listing_links",
    "cluster_users",
    "company_slugs",
    "constant_currency_prices",
    "conversion_rates",
    "country_order_amounts",
    "country_orders",
    "crawl_stage_counts",
    "currency_dimension",
    "currency_performance",
    "current_standings",
    "cut_search_pages",
    "daily_price_fact_load",
    "event_quality_report",
    "events_batch_load",
    "events_private_export",
    "extract_cards",
    "extract_descriptions",
    "extract_keywords",
    "find_ad_orphans",
    "flatten_ad_hierarchy",
    "fx_rate_table",
    "harmonize_standings",
    "hosted_model_batch",
    "ingest_new_listings",
    "land_league_payloads",
    "latency_percentiles_approx",
    "league_load_totals",
    "league_run_metrics",
    "league_standings",
    "league_teams",
    "learn_click_propensity",
    "learn_match_score",
    "lookup_listings",
    "master_team_ids",
    "parse_model_replies",
    "price_coverage_gaps",
    "price_moves",
    "price_report",
    "price_report_selected",
    "price_star_load",
    "product_click_report",
    "provider_reliability",
    "publish_warehouse_tables",
    "quote_prices_long",
    "rank_standings",
    "reconcile_providers",
    "render_alerts",
    "render_model_prompts",
    "render_scoring_prompts",
    "replace_sections",
    "route_scored_listings",
    "rule_model_agreement",
    "runtime_trend",
    "scan_corpus",
    "score_listings",
    "segment_users",
    "settle_model_requests",
    "split_responses",
    "standings_by_city",
    "standings_warehouse_load",
    "stock_dimension",
    "suggest_team_aliases",
    "tailor_documents",
    "tailoring_analysis",
    "technology_demand",
    "telemetry_report",
    "top_campaigns",
    "triage_listings",
    "triage_totals",
    "upsert_listings",
    "users_csv_load",
]
