"""Send requests to the hosted model in resumable chunks, with retries and fallback."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.execution import materialize, materialize_with_totals
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.plans import prompts, replies
from quayside.session import create_scratch_folder
from quayside.sinks.files import overwrite_table
from quayside.sinks.log import AppendLog
from quayside.sources.hosted_model import REQUEST_KEY, Sender, Task
from quayside.sources.tables import SCHEMAS

REQUESTS_PER_CHUNK = 20_000

_PROMPT_KEY = [*REQUEST_KEY, "prompt_hash"]
_ATTEMPT_SCHEMA = """
    task STRING, subject STRING, prompt_hash BIGINT, attempt INT, reply_id BIGINT, usable BOOLEAN"""


class ModelExchange:
    """Stores model replies under ``out_dir`` and tracks the prompt and attempt for each one.

    Replies are appended to ``model_replies.parquet``, which downstream jobs can read by using
    ``out_dir`` as their input directory. An attempt is logged in ``model_attempts`` before its
    reply is written and counts only once that reply exists, so an interrupted run neither loses
    nor duplicates a stored reply.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        tasks: Mapping[str, Task] = prompts.TASKS,
    ) -> None:
        path = f"{out_dir}/model_replies.parquet"
        self.landed = AppendLog(spark, path, SCHEMAS["model_replies"], ["reply_id"])
        self._noted = AppendLog(
            spark,
            f"{out_dir}/model_attempts",
            _ATTEMPT_SCHEMA,
            ["reply_id", "prompt_hash"],
        )
        self._tasks = tasks

    def ask(
        self,
        prompt_parts: DataFrame,
        senders: Sequence[Sender],
        chunk_requests: int | None = REQUESTS_PER_CHUNK,
    ) -> None:
        """Send every prompt that has no usable reply yet and store all replies.

        Senders are tried in order until a reply is usable or the task's attempt limit is reached.
        Replies are written in chunks of about ``chunk_requests`` requests, or in a single chunk if
        it is None. Reply IDs increase across chunks, so appending a chunk does not read any
        earlier replies.
        """
        answered = self._attempts().filter("usable")
        pending, totals = materialize_with_totals(
            prompts.build_requests(prompt_parts).join(
                answered, _PROMPT_KEY, "left_anti"
            ),
            F.expr("count(*) AS n_requests"),
        )
        if not totals["n_requests"]:
            return
        n_chunks = (
            math.ceil(totals["n_requests"] / chunk_requests) if chunk_requests else 1
        )
        used_ids = (
            self._noted.read()
            .select("reply_id")
            .union(self.landed.read().select("reply_id"))
        )
        last_id = used_ids.agg(F.expr("nvl(max(reply_id), 0)")).first()[0]
        for chunk in _stage_chunks(
            lookup_join(prompt_parts, pending, REQUEST_KEY, "inner"), n_chunks
        ):
            for attempt, send in enumerate(senders, 1):
                chunk = chunk.filter(F.col("task").isin(self._tasks_allowing(attempt)))
                new_replies, totals = materialize_with_totals(
                    send(chunk, self._tasks, last_id + 1),
                    F.expr("nvl(max(reply_id), 0) AS last_id"),
                )
                last_id = max(last_id, totals["last_id"])
                succeeded = self._land(chunk, new_replies, attempt).filter("usable")
                chunk = chunk.join(
                    broadcast_if_small(succeeded), REQUEST_KEY, "left_anti"
                )

    def outcomes(self, prompt_parts: DataFrame) -> DataFrame:
        """Return which attempt, if any, got a usable reply to each request's current prompt."""
        attempt_stats = (
            self._attempts()
            .groupBy(*_PROMPT_KEY)
            .agg(
                F.expr("min(if(usable, struct(attempt, reply_id), NULL)) AS good"),
                F.expr("max(attempt) AS n_attempts"),
            )
        )
        request_outcomes = (
            prompts.build_requests(prompt_parts)
            .join(attempt_stats, _PROMPT_KEY, "left")
            .selectExpr(
                *REQUEST_KEY,
                "nvl2(good, if(good.attempt = 1, 'first', 'fallback'), 'failed') AS outcome",
                "coalesce(good.attempt, n_attempts, 0) AS n_replies",
                "good.reply_id",
            )
        )
        payloads = replies.parse_replies(self.landed.read()).select(
            *REQUEST_KEY, "reply_id", "payload"
        )
        joined = request_outcomes.join(payloads, [*REQUEST_KEY, "reply_id"], "left")
        return joined.select(*request_outcomes.columns, "payload")

    def _tasks_allowing(self, attempt: int) -> list[str]:
        return [
            name for name, task in self._tasks.items() if attempt <= task.max_attempts
        ]

    def _attempts(self) -> DataFrame:
        return self._noted.read().join(self.landed.read(), "reply_id", "left_semi")

    def _land(
        self, chunk: DataFrame, new_replies: DataFrame, attempt: int
    ) -> DataFrame:
        requests = chunk.filter("part = 1").select(
            *_PROMPT_KEY, F.lit(attempt).alias("attempt")
        )
        attempts = materialize(
            replies.with_usable_flag(new_replies).join(requests, REQUEST_KEY)
        )
        self._noted.append(attempts)
        self.landed.append(new_replies)
        return attempts


def _stage_chunks(prompt_parts: DataFrame, n_chunks: int) -> Iterator[DataFrame]:
    """Stage the prompts partitioned by chunk, so each chunk reads only its own partition."""
    chunked = prompt_parts.withColumn(
        "chunk", F.pmod(F.hash(*REQUEST_KEY), F.lit(n_chunks))
    )
    staged = overwrite_table(
        chunked, f"{create_scratch_folder(prompt_parts.sparkSession)}/prompts", "chunk"
    )
    for chunk_id in range(n_chunks):
        yield staged.filter(F.col("chunk") == chunk_id)
