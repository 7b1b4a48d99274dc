import json
import logging
from collections import Counter
from operator import itemgetter

import pytest

from quayside import jobs
from quayside.jobs.listing_store import open_outbox, open_store
from quayside.jobs.listings import MERGE_TIME, ingest_with_fallback
from quayside.sinks.bucketed import BucketedTable
from tests import brute_force
from tests.support import (
    START,
    with_odd_sample,
    assert_has_records,
    at,
    land,
    landed,
    make_listing,
    collect_records,
    make_reply,
    make_response,
    sample_dir,
    table,
    tuples,
)

GOOD_MATCH = "Python, dbt, Airflow, SQL and Docker"


@pytest.fixture(scope="module", params=with_odd_sample("sf0.01"))
def sample(request):
    data_dir = sample_dir(request.param)
    return data_dir, landed(data_dir, "crawl_pages"), landed(data_dir, "job_store")


def make_crawl_pages(run_id, descriptions, page_number=0, **overrides):
    """Build a synthetic search page with one card per job ID.

    Also include a detail page for each job ID with a non-empty description.
    """
    base_row = {"run_id": run_id, "status_code": 200, "fetched_at": at(days=run_id)}
    cards = "".join(
        f'<li><a class="base-card__full-link" href="/view/{n}"></li>'
        for n in descriptions
    )
    pages = [
        base_row
        | {
            "kind": "search",
            "term": "data",
            "page": page_number,
            "html": cards,
            **overrides,
        }
    ]
    for job_id, text in descriptions.items():
        pages += (
            [base_row | {"kind": "detail", "job_id": job_id, "html": text}]
            if text
            else []
        )
    return pages


def land_crawls(data_dir, *crawls):
    pages = [page for crawl in crawls for page in crawl]
    return land(
        data_dir,
        "crawl_pages",
        [page | {"fetch_id": n} for n, page in enumerate(pages)],
    )


def read_stored_listings(spark, data_dir, output_dir):
    return {
        row["job_id"]: row
        for row in collect_records(open_store(spark, data_dir, output_dir).read())
    }


def test_page_parsing_matches_reference_parser(spark, sample):
    data_dir, pages, _ = sample
    assert_has_records(
        jobs.extract_cards(spark, data_dir), brute_force.extract_cards(pages)
    )
    assert_has_records(
        jobs.extract_descriptions(spark, data_dir),
        brute_force.extract_descriptions(pages),
    )
    assert_has_records(
        jobs.cut_search_pages(spark, data_dir), brute_force.valid_search_pages(pages)
    )


def test_ingestion_and_triage_match_reference(spark, sample):
    data_dir, pages, store = sample
    assert_has_records(
        jobs.ingest_new_listings(spark, data_dir),
        brute_force.new_listings(pages, store),
    )
    assert_has_records(
        jobs.triage_listings(spark, data_dir), brute_force.triage(pages, store)
    )


def test_stage_counts_match_reference(spark, sample):
    data_dir, pages, store = sample
    run_ids = {page["run_id"] for page in pages}
    valid_pages = brute_force.valid_search_pages(pages)
    triaged = list(brute_force.triage(pages, store))
    stages = {
        "n_pages": valid_pages,
        "n_cards": brute_force.extract_cards(valid_pages),
        "ingested": brute_force.new_listings(pages, store),
        "scored": filter(itemgetter("scored"), triaged),
        "notified": filter(itemgetter("alerted"), triaged),
    }
    counts = {
        name: Counter(row.get("run_id", min(run_ids)) for row in stages[name])
        for name in stages
    }
    expected = [
        {"run_id": run_id} | {name: counts[name][run_id] for name in stages}
        for run_id in run_ids
    ]
    assert_has_records(jobs.crawl_stage_counts(spark, data_dir), expected)


def test_upsert_listings_matches_reference_and_is_idempotent(spark, sample, out):
    data_dir, pages, store = sample
    get_job_id = itemgetter("job_id")
    nonempty_descriptions = filter(
        itemgetter("description"), brute_force.extract_descriptions(pages)
    )
    latest_descriptions = brute_force.last_per_key(
        nonempty_descriptions, get_job_id, brute_force.fetch_order
    )
    latest_cards = brute_force.last_per_key(
        brute_force.extract_cards(pages), get_job_id, brute_force.card_order
    )
    expected = {row["job_id"]: row for row in store}
    defaults = {
        "description": None,
        "match_score": None,
        "status": "scraped",
        "created_at": MERGE_TIME,
    }
    for job_id, card in latest_cards.items():
        base_row = expected.get(job_id, defaults)
        expected[job_id] = (
            base_row
            | latest_descriptions.get(job_id, {})
            | card
            | {"updated_at": MERGE_TIME}
        )
    for _ in range(2):
        assert_has_records(
            jobs.upsert_listings(spark, data_dir, out), expected.values()
        )


def test_pagination_stops_when_page_is_missing_empty_or_latest_fetch_failed(
    spark, data
):
    card = {"1": None}
    land_crawls(
        data,
        *[make_crawl_pages(1, card, page_number) for page_number in range(5)],
        *[make_crawl_pages(2, card, page_number) for page_number in (0, 2)],
        *[
            make_crawl_pages(3, card, 0),
            make_crawl_pages(3, card, 1, html="<!-- <li> --><link>"),
            make_crawl_pages(3, card, 2),
        ],
        *[
            make_crawl_pages(4, card, 0),
            make_crawl_pages(4, card, 0, status_code=None),
            make_crawl_pages(4, card, 1),
        ],
    )
    valid_pages_df = jobs.cut_search_pages(spark, data)
    assert tuples(valid_pages_df, "run_id", "page") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_scoring_rewards_tech_stack_matches_and_penalizes_seniority(spark, data):
    expected_scores = {
        GOOD_MATCH: 10,
        f"{GOOD_MATCH}, Spark": 10,
        f"{GOOD_MATCH}, with product managers": 5,
        f"{GOOD_MATCH}, Spark, 7+ years": 6,
        "No Python here, only NoSQL": 5,
        "Spark, looking ahead": 1,
        " ": 2,
    }
    rows = [
        make_listing(str(n), description=text)
        for n, text in enumerate([*expected_scores, "", None])
    ]
    scored_df = jobs.score_listings(spark, land(data, "job_store", rows))
    assert [score for _, score in tuples(scored_df, "job_id", "match_score")] == list(
        expected_scores.values()
    )


def test_triage_updates_only_pending_listings_and_alerts_once(spark, data, out, caplog):
    ineligible_listings = [
        make_listing("1", status="skipped"),
        make_listing("2", status=None),
        make_listing("3", description=""),
        make_listing("4", status="scored"),
    ]
    land(
        data,
        "job_store",
        [
            *ineligible_listings,
            make_listing("5", status="scored", match_score=8),
            make_listing("6"),
        ],
    )
    land_crawls(
        data,
        make_crawl_pages(1, {"1": GOOD_MATCH, "7": None, "8": None}),
        make_crawl_pages(2, {"7": GOOD_MATCH}),
    )
    with caplog.at_level(logging.INFO, "quayside"):
        alerted = tuples(
            jobs.triage_listings(spark, data, out).filter("alerted"), "job_id"
        )
    assert alerted == [("5",), ("7",)]
    assert "ingested: 1, scored: 2, notified: 2" in caplog.text
    store = read_stored_listings(spark, data, out)
    assert sorted(
        job_id for job_id in store if store[job_id]["updated_at"] != START
    ) == [*"567"]
    assert (store["6"]["status"], store["6"]["created_at"]) == ("skipped", START)
    assert json.loads(store["6"]["key_technologies"]) == ["Python", "dbt"]
    assert len(store["6"]) == 12 and all(store["6"].values())
    assert jobs.triage_listings(spark, data, out).filter("alerted").isEmpty()
    assert read_stored_listings(spark, data, out) == store
    assert tuples(open_outbox(spark, out).read(), "job_id") == alerted


def test_triage_totals_equal_sum_of_per_run_counts(spark, sample, out):
    run_counts_df = jobs.crawl_stage_counts(spark, sample[0])
    expected = tuples(run_counts_df.groupBy().sum("ingested", "scored", "notified"))
    assert tuples(jobs.triage_totals(spark, sample[0], out)) == expected != [(0, 0, 0)]
    assert tuples(jobs.triage_totals(spark, sample[0], out)) == [(0, 0, 0)]


def test_triage_runs_without_existing_store_and_respects_options(
    spark, data, out, tmp_path
):
    land_crawls(
        data,
        make_crawl_pages(1, {"1": "SQL"}),
        make_crawl_pages(1, {"2": "SQL"}, 1),
        make_crawl_pages(2, {}),
    )
    standby_dir = land(
        tmp_path / "standby", "job_store", [make_listing("s1", description="none")]
    )
    result_df = jobs.triage_listings(
        spark,
        data,
        out,
        page_limit=1,
        threshold=3,
        standby_path=f"{standby_dir}/job_store.parquet",
    )
    assert tuples(result_df, "job_id", "status") == [
        ("1", "notified_console"),
        ("s1", "skipped"),
    ]


def test_standby_fallback_applies_only_to_first_run_without_new_listings(spark, data):
    standby_df = table(
        "job_store", [make_listing("known"), make_listing("spare", description=None)]
    )
    land(data, "job_store", [make_listing("known")])

    def run_ingestion():
        return tuples(
            ingest_with_fallback(spark, data, standby_df), "job_id", "run_id", "origin"
        )

    land_crawls(data, make_crawl_pages(1, {"1": "text"}))
    assert run_ingestion() == [("1", 1, "crawl")]
    land_crawls(data, make_crawl_pages(2, {"1": "text"}), make_crawl_pages(3, {}))
    assert run_ingestion() == [("1", 1, "crawl"), ("spare", 2, "standby")]


def test_routing_retry_after_failed_merge_does_not_duplicate_alerts(
    spark, data, out, monkeypatch
):
    scores = {"low": 7, "sent": 8, "unsent": 9}
    land(
        data,
        "job_store",
        [make_listing(n, status="scored", match_score=s) for n, s in scores.items()],
    )
    send_results = [
        ("low", 200),
        ("sent", 500),
        ("sent", 200),
        ("sent", 200),
        ("unsent", 500),
    ]
    rows = [
        make_response("send", job_id, "", source="chat", status_code=code)
        for job_id, code in send_results
    ]
    land(data, "api_responses", rows)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BucketedTable, "merge", lambda *_: 1 / 0)
        jobs.route_scored_listings(spark, data, out)
    statuses = [
        ("low", "skipped"),
        ("sent", "notified"),
        ("unsent", "notified_console"),
    ]
    assert (
        tuples(jobs.route_scored_listings(spark, data, out), "job_id", "new_status")
        == statuses
    )
    assert tuples(open_store(spark, data, out).read(), "job_id", "status") == statuses
    assert tuples(open_outbox(spark, out).read(), "job_id") == [("sent",), ("unsent",)]


def test_latest_valid_model_score_is_applied_once(spark, data, out):
    land(
        data,
        "job_store",
        [make_listing("1"), make_listing("2"), make_listing("3", status="skipped")],
    )
    valid_reply = make_reply(
        "score", "1", {"match_score": 9, "key_technologies": ["é", 5], "fit_reasons": 1}
    )
    invalid_replies = [
        make_reply("score", "1", {"match_score": score})
        for score in (11, "9", 9.0, None)
    ]
    invalid_replies.append(make_reply("score", "2", "No JSON here."))
    ignored_replies = [
        make_reply("score", "3", {"match_score": 2}),
        make_reply("score", "unknown", {"match_score": 2}),
    ]
    land(data, "model_replies", [valid_reply, *invalid_replies, *ignored_replies])
    updated_df = jobs.apply_model_scores(spark, data, out).filter("updated")
    assert tuples(updated_df) == [("1", True, "scored", 9, "é", "", "")]
    store = read_stored_listings(spark, data, out)
    assert json.loads(store["1"]["key_technologies"]) == ["é"]
    assert [job_id for job_id in store if store[job_id]["updated_at"] != START] == ["1"]
    assert jobs.apply_model_scores(spark, data, out).filter("updated").isEmpty()
    assert read_stored_listings(spark, data, out) == store
    rejects = tuples(spark.read.parquet(f"{out}/score_rejects"), "reply_id")
    assert rejects == [(row["reply_id"],) for row in invalid_replies]


def test_crawl_to_alert_end_to_end_with_store_in_input_directory(spark, data):
    land(
        land_crawls(data, make_crawl_pages(1, {"7": "Go and Rust"})),
        "api_responses",
        [],
    )
    jobs.upsert_listings(spark, data, data)
    assert tuples(jobs.render_scoring_prompts(spark, data), "job_id") == [("7",)]
    land(data, "model_replies", [make_reply("score", "7", {"match_score": 9})])
    jobs.apply_model_scores(spark, data, data)
    assert tuples(jobs.route_scored_listings(spark, data, data)) == [
        ("7", 9, "notified_console")
    ]
    assert jobs.render_scoring_prompts(spark, data).isEmpty()


def test_alerts_escape_values_in_html_only(spark, data):
    row = make_listing(
        "1",
        status="scored",
        match_score=9,
        title="<R&D>",
        link='a"b',
        key_technologies="[",
    )
    (alert,) = collect_records(
        jobs.render_alerts(spark, land(data, "job_store", [row]))
    )
    details = "Fit: No reasons provided.\nStack: [\nAction: No action items."
    assert alert["plain"] == f'\N{FIRE} 9/10 <R&D> at Acme\n{details}\na"b'
    assert alert["html"] == (
        f'<b>\N{FIRE} 9/10 &lt;R&amp;D&gt; at Acme</b>\n{details}\n<a href="a&quot;b">Open</a>'
    )


def test_rule_model_agreement_groups_by_score_pair(spark, data):
    strong_match = "python dbt airflow"
    cases = [
        (8, strong_match),
        (8, strong_match),
        (7, strong_match),
        (2, "senior"),
        (None, strong_match),
        (5, ""),
    ]
    rows = [
        make_listing(str(n), match_score=s, description=d)
        for n, (s, d) in enumerate(cases)
    ]
    assert tuples(jobs.rule_model_agreement(spark, land(data, "job_store", rows))) == [
        (2, 1, 1, 0.25, True),
        (7, 8, 1, 0.25, False),
        (8, 8, 2, 0.5, True),
    ]


def test_company_slugs_counts_filename_collisions(spark, data):
    names = ["Thé & Co.", "Thé & Co.", "THÉ - CO!", "日本 1", "?"]
    land(
        data,
        "job_store",
        [make_listing(str(n), company=name) for n, name in enumerate(names)],
    )
    assert tuples(jobs.company_slugs(spark, data)) == [
        ("?", "_", "", 1, 1),
        ("THÉ - CO!", "thé___co_", "th-co", 1, 2),
        ("Thé & Co.", "thé___co_", "th-co", 2, 2),
        ("日本 1", "日本_1", "1", 1, 1),
    ]


def test_lookup_parses_only_json_string_arrays(spark, data):
    json_arrays = ['["C\\u002b", "go", "go"]', "[]", '["a", 1]', None, '["not asked"]']
    land(
        data,
        "job_store",
        [
            make_listing(str(n), key_technologies=value)
            for n, value in enumerate(json_arrays)
        ],
    )
    score_replies = [
        make_reply("score", job_id, "", status_code=500) for job_id in "001239"
    ]
    land(data, "model_replies", [*score_replies, make_reply("tailor", "4", "")])
    actual = tuples(
        jobs.lookup_listings(spark, data), "job_id", "technologies", "n_technologies"
    )
    assert actual == [
        ("0", "C+, go, go", 3),
        ("1", "", 0),
        ("2", json_arrays[2], None),
        ("3", None, None),
    ]


def test_listing_id_is_first_digit_sequence_after_url_marker(spark, data):
    links = {
        "007": "/view/007?a?b",
        "55": "/view/b2b-role-55",
        "8": "/view/x?currentJobId=8",
        "9": "/VIEW/9?currentJobId=x9",
    }
    land(
        data,
        "job_store",
        [make_listing(job_id, link=link) for job_id, link in links.items()],
    )
    assert tuples(jobs.check_listing_links(spark, data)) == [
        ("007", "/view/007", "007", True),
        ("55", "/view/b2b-role-55", "2", False),
        ("8", "/view/x", "8", True),
        ("9", "/VIEW/9", None, False),
    ]


def test_technology_demand_counts_each_listing_once_per_technology(spark, data):
    rows = [
        make_listing("1", key_technologies='["SQL", " sql\\t", ""]', match_score=8),
        make_listing("2", key_technologies='["sql"]', match_score=7, company="acme"),
        make_listing("3", key_technologies='["sql", "Go"]'),
        make_listing("4", key_technologies='["sql", null]', match_score=10),
    ]
    demand_df = jobs.technology_demand(spark, land(data, "job_store", rows))
    assert tuples(demand_df) == [("go", 1, 1, 0, None), ("sql", 3, 2, 1, 7.5)]
