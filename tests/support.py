"""Test helpers for building small source tables and comparing results."""

import json
import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.session import create_scratch_folder, get_shared_folder
from quayside.sources.tables import SCHEMAS

START = datetime(2025, 1, 6, 12, tzinfo=UTC)

_LOG_WAIT_MS = 120_000
_ids = count(1)


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def with_odd_sample(name: str) -> list[str]:
    """Return ``name`` and, if present, ``odd``: a copy with extra nulls, duplicate rows and keys."""
    return [name, "odd"] if Path(sample_dir("odd")).is_dir() else [name]


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given in ``days``, ``minutes``, etc."""
    return START + timedelta(**offset)


def table(name_or_schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame with a source table's schema or a DDL schema. Missing columns are null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(name_or_schema, rows))


def evaluate(
    function: Callable[[Column], Column], values: Sequence, data_type: str = "STRING"
) -> list:
    """Apply a column function to ``values`` and collect the results."""
    df = table(f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_records(df.select(function(df.value).alias("result")))
    ]


def make_response(endpoint: str, key: str, body: object, **columns: object) -> dict:
    """Build an ``api_responses`` row with an increasing ID. A list or dict body is JSON-encoded."""
    return {
        "response_id": next(_ids),
        "run_id": 1,
        "source": "fx" if endpoint in ("rates", "currencies") else "stocks",
        "endpoint": endpoint,
        "request_key": key,
        "status_code": 200,
        "latency_ms": 10,
        "fetched_at": START,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_reply(task: str, subject: str, answer: object, **columns: object) -> dict:
    """A row of ``model_replies``, made up for the tests. An answer that is no text is encoded."""
    text = answer if isinstance(answer, str) else json.dumps(answer)
    return {
        "reply_id": next(_ids),
        "task": task,
        "subject": subject,
        "status_code": 200,
        "received_at": START,
        "body": json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]}),
        **columns,
    }


def make_listing(job_id: str, **columns: object) -> dict:
    """Build an unscored ``job_store`` row."""
    return {
        "job_id": job_id,
        "title": "Data Engineer",
        "company": "Acme",
        "link": f"https://jobs.example/view/{job_id}",
        "description": "Python and dbt",
        "status": "scraped",
        "created_at": START,
        "updated_at": START,
        **columns,
    }


def make_corpus_file(
    corpus: str, path: str, content: bytes | None, **columns: object
) -> dict:
    """Build a ``corpus_files`` row."""
    metadata = {
        "file_id": next(_ids),
        "corpus": corpus,
        "path": path,
        "modified_at": START,
    }
    return {**metadata, "content": content, **columns}


def make_event(
    event_type: str | None, user_id: int | None, time: datetime | None, **columns
) -> dict:
    """Build a ``chart_events`` row with no ingestion delay."""
    return {
        "event_id": next(_ids),
        "event_time": time,
        "received_at": time or START,
        "user_id": user_id,
        "event_type": event_type,
        "chart": "plans",
        **columns,
    }


def land(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> str:
    """Append a Parquet file to a source table and return ``data_dir``. Missing columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    pq.write_table(
        _to_arrow_table(table_name, rows),
        temp_path := table_dir / f".{uuid.uuid4().hex}",
    )
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def landed(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a source table."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def data_files(table_dir: Path | str) -> set[Path]:
    """Return the part files of an output table."""
    return set(Path(table_dir).rglob("part-*"))


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with UTC timestamps regardless of the system time zone."""
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    return _sort_rows(
        _as_tuples((rows.select(*columns) if columns else rows).toArrow())
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert left == right or all(map(_same_value, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_has_records(rows: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that ``expected`` is non-empty and matches ``rows`` on the DataFrame's columns."""
    columns = rows.columns
    expected = [[row[name] for name in columns] for row in expected]
    assert expected
    assert_same_rows(tuples(rows), expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of source tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(rows: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the query's columns, types and rows. Return the row count."""
    actual = rows.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_signatures(actual) == _column_signatures(
        expected
    ), f"{_column_signatures(actual)} != {_column_signatures(expected)}"
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(_as_tuples(actual), _as_tuples(expected))
    return actual.num_rows


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run_case`` concurrently for each selected test that uses the calling fixture.

    A single job on small tables leaves most cores idle. ``run_case`` receives the test's
    parameters, and the yielded futures are keyed by test name.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(run_case, **item.callspec.params)
            for item in test_items
        }
        pool.shutdown(cancel_futures=True)


def executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class Cost:
    """Action, I/O and shuffle metrics for a Spark workload."""

    n_actions: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    checkpoint_bytes: int = 0
    by_batch: dict[int, "Cost"] = field(default_factory=lambda: defaultdict(Cost))

    def add(self, task_metrics: dict) -> None:
        """Add one task's event log metrics to the totals."""
        self.read_rows += task_metrics["Input Metrics"]["Records Read"]
        self.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        self.written_rows += task_metrics["Output Metrics"]["Records Written"]


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Measure all of the session's work inside the context. Metrics are populated on exit."""
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def checkpoint_and_retain(rows: DataFrame) -> DataFrame:
        # Hold a reference, because Spark cleans up unreferenced checkpoints.
        retained_dfs.append(checkpointed_df := original_checkpoint(rows))
        return checkpointed_df

    df_class, retained_dfs = type(spark.range(0)), []
    cost = Cost()
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    batch_id_by_stage = {}
    with pytest.MonkeyPatch.context() as patch, _capture_event_log(spark) as events:
        original_checkpoint = df_class.checkpoint
        patch.setattr(df_class, "checkpoint", checkpoint_and_retain)
        yield cost
    for event in events:
        if event["Event"].endswith("SQLExecutionStart"):
            cost.n_actions += 1
        elif event["Event"] == "SparkListenerStageSubmitted":
            batch_id = event["Properties"].get("streaming.sql.batchId", -1)
            batch_id_by_stage[event["Stage Info"]["Stage ID"]] = int(batch_id)
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            cost.add(event["Task Metrics"])
            cost.by_batch[batch_id_by_stage.get(event["Stage ID"], -1)].add(
                event["Task Metrics"]
            )
    for rdd_dir in set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints:
        cost.checkpoint_bytes += sum(
            file.stat().st_size for file in data_files(rdd_dir)
        )


@contextmanager
def _capture_event_log(spark: SparkSession) -> Iterator[list[dict]]:
    """Log Spark events to a scratch directory and load them into the yielded list on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir = create_scratch_folder(spark)
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir), conf
    )
    context.listenerBus().waitUntilEmpty(_LOG_WAIT_MS)
    listener.start()
    context.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty(_LOG_WAIT_MS)
        context.removeSparkListener(listener)
        listener.stop()
    with Path(urlparse(log_dir).path, "events").open("rb") as lines:
        events += map(json.loads, lines)


def _to_arrow_table(name_or_schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(name_or_schema, name_or_schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _column_signatures(rows: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in rows.schema]


def _as_tuples(rows: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in rows.columns]))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
