"""Asking a hosted language model from the executors in bulk, or replaying what it once said."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.operators.arrow import pickle_module_by_value
from quayside.operators.dedup import top
from quayside.operators.joins import lookup_join

pickle_module_by_value(__name__)

REQUEST_KEY = ["task", "subject"]
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

_REPLY_SCHEMA = pa.schema(
    [
        ("task", pa.string()),
        ("subject", pa.string()),
        ("status_code", pa.int32()),
        ("received_at", pa.timestamp("us", "UTC")),
        ("body", pa.string()),
    ]
)


@dataclass(frozen=True)
class Task:
    """What all requests of one task carry, and how many senders may try one."""

    answer_fields: Mapping[str, dict]
    temperature: float | None = None
    max_attempts: int = 2

    def generation_config(self) -> dict:
        """The settings as they travel with a request."""
        fields = dict(self.answer_fields)
        schema = {"type": "object", "properties": fields, "required": list(fields)}
        config = {"responseMimeType": "application/json", "responseJsonSchema": schema}
        return (
            config
            if self.temperature is None
            else config | {"temperature": self.temperature}
        )


Sender = Callable[[DataFrame, Mapping[str, Task], int], DataFrame]
"""Takes the parts of prompts, their tasks and the first free reply id, and gives at most one row of
``model_replies`` per request."""


@dataclass(frozen=True)
class ReplaySender:
    """Answers each request with the ``turn``-th recorded reply to it, counted from 1, if any."""

    recorded: DataFrame
    turn: int

    def __call__(
        self, parts: DataFrame, tasks: Mapping[str, Task], first_id: int
    ) -> DataFrame:
        asked = lookup_join(
            self.recorded, parts.where("part = 1"), REQUEST_KEY, "left_semi"
        )
        ordered = top(
            asked, REQUEST_KEY, [F.asc("received_at"), F.asc("reply_id")], self.turn
        )
        return ordered.where(F.col("place") == self.turn).select(*self.recorded.columns)


@dataclass(frozen=True)
class HttpSender:
    """Posts prompts to a content-generation endpoint, backing off while it is busy or down.

    At most ``n_tasks`` times ``calls_per_task`` calls are in flight, which should follow the
    provider's rate limit. A prompt beyond the ``max_bytes`` that the provider takes is not even put
    together, and gets status 413. The key is read from the executors' environment, so that it is in
    no plan and no log. Every action on the replies calls the model again.
    """

    url: str
    key_variable: str = "MODEL_API_KEY"
    key_header: str = "x-api-key"
    timeout_seconds: float = 60
    retries: int = 3
    backoff_seconds: float = 1
    n_tasks: int = 8
    calls_per_task: int = 4
    max_bytes: int = 20 << 20

    def __call__(
        self, parts: DataFrame, tasks: Mapping[str, Task], first_id: int
    ) -> DataFrame:
        fits = (F.sum(F.octet_length("prompt")) <= self.max_bytes).alias("fits")
        sized = lookup_join(parts, parts.groupBy(*REQUEST_KEY).agg(fits), REQUEST_KEY)
        in_order = F.expr(
            "sort_array(collect_list(if(fits, struct(part, prompt), NULL))).prompt"
        )
        requests = sized.groupBy(*REQUEST_KEY).agg(in_order.alias("texts"))
        replies = requests.repartition(self.n_tasks, *REQUEST_KEY).mapInArrow(
            partial(self._ask_batches, tasks), from_arrow_schema(_REPLY_SCHEMA)
        )
        return replies.select(
            (F.monotonically_increasing_id() + first_id).alias("reply_id"), "*"
        )

    def send(self, message: dict) -> tuple[int | None, str | None]:
        """The status code and body of the answer to one message, or two nulls if there was none."""
        status, body = self._post(message)
        for retry in range(self.retries):
            if status not in TRANSIENT_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self._post(message)
        return status, body

    def _ask_batches(
        self, tasks: Mapping[str, Task], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                replies = pool.map(partial(self._ask, tasks), batch.to_pylist())
                yield pa.RecordBatch.from_pylist(list(replies), _REPLY_SCHEMA)

    def _ask(self, tasks: Mapping[str, Task], request: dict) -> dict:
        message = {
            "contents": [{"parts": [{"text": text} for text in request["texts"]]}],
            "generationConfig": tasks[request["task"]].generation_config(),
        }
        too_large = HTTPStatus.REQUEST_ENTITY_TOO_LARGE.value, None
        status, body = self.send(message) if request["texts"] else too_large
        return request | {
            "status_code": status,
            "received_at": datetime.now(UTC),
            "body": body,
        }

    def _post(self, message: dict) -> tuple[int | None, str | None]:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            self.url, json.dumps(message).encode(), headers
        )
        request.add_unredirected_header(self.key_header, os.environ[self.key_variable])
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as answer:
                return answer.status, answer.read().decode(errors="replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, refusal.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None
