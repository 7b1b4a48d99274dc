"""The model's replies and the key here are made up for the tests; nothing is sent anywhere."""

import io
import json
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import pytest

from quayside import jobs
from quayside.jobs.model_exchange import ModelExchange
from quayside.plans.prompts import TASKS
from quayside.sinks.log import AppendLog
from quayside.sources.hosted_model import HttpSender, ReplaySender
from tests.support import (
    at,
    make_corpus_file,
    land,
    make_listing,
    measured,
    make_reply,
    table,
    tuples,
)

PARTS_SCHEMA = "task STRING, subject STRING, part BIGINT, prompt STRING"
VALID_ANSWER = '{"match_score": 9}'


def test_replies_are_parsed_or_rejected(spark, data, out):
    valid_texts = [
        '{"a": 1}',
        ' ```json\n{"a": 1}\n```\n',
        '```{"a": 1}',
        '\N{EM SPACE}{"a": 1}```',
    ]
    valid = [make_reply("score", "1", text) for text in valid_texts]
    invalid = [
        (make_reply("score", "1", text), "not_object")
        for text in ("[]", "{} {}", "{", "```", "null")
    ]
    non_string_body = '{"candidates": [{"content": {"parts": [{"text": {}}]}}]}'
    for body in (
        None,
        "{",
        '{"candidates": []}',
        non_string_body,
        valid[0]["body"] + "x",
    ):
        invalid.append((make_reply("score", "1", "", body=body), "no_text"))
    invalid.append((make_reply("score", "1", "{}", status_code=None), "bad_status"))
    land(data, "model_replies", valid + [row for row, _ in invalid])
    assert tuples(
        jobs.parse_model_replies(spark, data, out), "reply_id", "outcome", "payload"
    ) == [
        *[(row["reply_id"], "ok", '{"a": 1}') for row in valid],
        *[(row["reply_id"], outcome, None) for row, outcome in invalid],
    ]
    rejects = tuples(
        spark.read.parquet(f"{out}/reply_rejects"), "reply_id", "outcome", "body"
    )
    assert rejects == [
        (row["reply_id"], outcome, row["body"]) for row, outcome in invalid
    ]


def test_scoring_prompt_uses_configured_template_profile_and_rule(spark, data):
    land(
        data,
        "job_store",
        [
            make_listing("1", description="{title} 100%"),
            make_listing("2", status="scored"),
        ],
    )
    prompts_df = jobs.render_scoring_prompts(
        spark, data, "{profile}/{rule}/{description}", "me", "be"
    )
    assert tuples(prompts_df) == [("1", "me/be/{title} 100%")]


def test_prompts_include_untruncated_input_for_each_task(spark, data):
    description = "word " * 50_000 + "end"
    land(data, "job_store", [make_listing("1", description=description)])
    land(data, "corpus_files", [make_corpus_file("cv", "master_cv.md", b"My life")])
    prompts = tuples(jobs.render_model_prompts(spark, data))
    assert [
        (*key, description in text, "My life" in text) for *key, _, text in prompts
    ] == [
        ("review", "cv", False, True),
        ("score", "1", True, False),
        ("tailor", "1", True, True),
    ]


def test_large_corpus_is_split_into_parts_of_one_review_request(spark, data):
    files = [
        make_corpus_file("large", f"{n:03}.py", f"text {n:03}".encode())
        for n in range(120)
    ]
    land(land(data, "job_store", []), "corpus_files", files)
    parts = tuples(jobs.render_model_prompts(spark, data), "part", "prompt")
    ((bundle,),) = tuples(jobs.bundle_corpus(spark, data), "bundle")
    assert len(parts) == 3 and "".join(text for _, text in parts).endswith(bundle)


def test_requests_resolve_from_first_two_replies_and_scores_are_applied(
    spark, data, out
):
    land(
        data,
        "job_store",
        [make_listing(name) for name in ("easy", "hard", "hopeless", "silent")],
    )
    land(
        data,
        "corpus_files",
        [make_corpus_file("code", "a.py", b""), make_corpus_file("art", "a.png", b"")],
    )
    recorded = [
        make_reply("score", "easy", "prose", reply_id=1, received_at=at(seconds=1)),
        make_reply("score", "easy", VALID_ANSWER, reply_id=2),
        make_reply("score", "hard", {"match_score": 99}, reply_id=3),
        make_reply("score", "hard", f"```json{VALID_ANSWER}```", reply_id=4),
        make_reply("score", "hopeless", VALID_ANSWER, reply_id=5, status_code=503),
        make_reply("score", "hopeless", "prose", reply_id=6),
        make_reply("score", "hopeless", VALID_ANSWER, reply_id=7),
        make_reply("tailor", "easy", VALID_ANSWER, reply_id=8),
        make_reply("review", "code", "prose", reply_id=9),
        make_reply("review", "code", {}, reply_id=10),
        make_reply("review", "art", {}, reply_id=11),
    ]
    outcomes_df = jobs.settle_model_requests(
        spark, land(data, "model_replies", recorded), out
    )
    assert tuples(outcomes_df) == [
        ("review", "code", "failed", 1, None, None),
        ("score", "easy", "first", 1, 2, VALID_ANSWER),
        ("score", "hard", "fallback", 2, 4, VALID_ANSWER),
        ("score", "hopeless", "failed", 2, None, None),
        ("score", "silent", "failed", 0, None, None),
        ("tailor", "easy", "failed", 1, None, None),
        *[
            ("tailor", name, "failed", 0, None, None)
            for name in ("hard", "hopeless", "silent")
        ],
    ]
    consumed = [row for row in recorded if row["reply_id"] not in (1, 7, 10, 11)]
    stored_df = spark.read.parquet(f"{out}/model_replies.parquet")
    assert tuples(stored_df) == tuples(table("model_replies", consumed))
    land(
        out, "job_store", [make_listing(name) for name in ("easy", "hard", "hopeless")]
    )
    scores = tuples(jobs.apply_model_scores(spark, out, out), "job_id", "match_score")
    assert scores == [("easy", 9), ("hard", 9), ("hopeless", None)]


def test_rerun_resumes_and_sends_only_prompts_without_valid_reply(
    spark, out, monkeypatch
):
    subjects = list("abcdef")
    recorded = [
        make_reply("score", name, "prose" if name == "f" else VALID_ANSWER)
        for name in subjects
    ]
    replay = ReplaySender(table("model_replies", recorded), 1)
    exchange = ModelExchange(spark, out)
    original_append = AppendLog.append

    def run_exchange(changed_subject=None, chunk_requests=100):
        def send(parts_df, *args):
            sent_subjects.update(subject for (subject,) in tuples(parts_df, "subject"))
            return replay(parts_df, *args)

        sent_subjects = set()
        prompts = [
            ("score", name, 1, f"{name} {name == changed_subject}") for name in subjects
        ]
        exchange.ask(table(PARTS_SCHEMA, prompts), [send], chunk_requests)
        return sent_subjects

    def fail_on_second_reply_append(log, df):
        if log is exchange.landed and not log.read().isEmpty():
            raise RuntimeError("stopped by the test")
        original_append(log, df)

    monkeypatch.setattr(AppendLog, "append", fail_on_second_reply_append)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        run_exchange(chunk_requests=3)
    monkeypatch.undo()
    stored_subjects = {
        subject for (subject,) in tuples(exchange.landed.read(), "subject")
    }
    assert stored_subjects and run_exchange() == set(subjects) - stored_subjects | {"f"}
    assert run_exchange(changed_subject="a") == {"a", "f"}
    assert tuples(exchange.landed.read()) == tuples(replay.recorded)


def test_chunk_does_not_read_replies_from_previous_chunks(spark, tmp_path):
    def send(parts_df, _, first_id):
        return parts_df.selectExpr(
            f"{first_id} + bigint(subject) AS reply_id",
            *(
                "task",
                "subject",
                "500 AS status_code",
                "now() AS received_at",
                "'' AS body",
            ),
        )

    def count_rows_read(n_chunks):
        with measured(spark) as metrics:
            ModelExchange(spark, f"{tmp_path}/{n_chunks}").ask(
                parts_df, [send], 6000 // n_chunks
            )
        return metrics.read_rows

    parts_df = table(
        PARTS_SCHEMA, [("score", str(n), 1, "prompt") for n in range(6000)]
    )
    assert count_rows_read(6) < 1.25 * count_rows_read(3)


def test_request_contains_ordered_parts_and_task_config():
    class EchoSender(HttpSender):
        def send(self, message):
            return 200, json.dumps(message)

    parts = [
        ("review", "code", 2, "b"),
        ("review", "code", 1, "a"),
        ("score", "1", 1, "c"),
    ]
    parts += [("tailor", "1", 1, "d"), ("tailor", "2", 1, "too long")]
    replies_df = EchoSender("", max_bytes=5, n_tasks=2)(
        table(PARTS_SCHEMA, parts), TASKS, 100
    )
    *sent, rejected = tuples(replies_df, "task", "subject", "status_code", "body")
    assert rejected == ("tailor", "2", 413, None)
    messages = [json.loads(body) for *_, body in sent]
    assert messages[0]["contents"] == [{"parts": [{"text": "a"}, {"text": "b"}]}]
    configs = [message["generationConfig"] for message in messages]
    assert [config.get("temperature") for config in configs] == [None, 0.1, 0.2]
    assert configs[1]["responseJsonSchema"]["properties"]["match_score"] == {
        "type": "integer"
    }


def test_http_sender_retries_only_transient_errors(monkeypatch):
    def make_http_error(code):
        return urllib.error.HTTPError(
            "https://model.example", code, "", {}, io.BytesIO(b"no")
        )

    response = MagicMock()
    response.__enter__.return_value.status = 200
    response.__enter__.return_value.read.return_value = b"yes"
    urlopen = MagicMock(
        side_effect=[
            TimeoutError(),
            make_http_error(429),
            response,
            make_http_error(400),
        ]
    )
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setenv("MODEL_API_KEY", "made-up")
    send = HttpSender("https://model.example", backoff_seconds=0).send
    assert [send({"n": 1}), send({"n": 2})] == [(200, "yes"), (400, "no")]
    request = urlopen.call_args.args[0]
    assert json.loads(request.data) == {"n": 2}
    assert request.get_header("X-api-key") == "made-up"
