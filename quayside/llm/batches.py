"""Handing rows to NumPy code in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_offsets, find_group_offsets
from quayside.operators.arrow import limit_batch_bytes
from quayside.operators.execution import repartition_by_keys

# The arrays made from this much text still fit a core's cache.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def valid_utf8_text() -> Column:
    """The column ``text``, with any bytes that are not UTF-8 replaced."""
    return F.make_valid_utf8("text").alias("text")


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into even runs of about ``limit`` in size at most. A row is never cut."""
    before = sizes_to_offsets(sizes)
    n_portions = max(-(-before[-1] // limit), 1)
    bounds = find_group_offsets(before[:-1] * n_portions // max(before[-1], 1))
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def with_text_fields(
    docs: DataFrame,
    function: Callable[[pa.Array], pa.StructArray],
    fields: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``fields`` that ``function`` computes from texts, replacing columns of those names.

    Only the text travels to Python, and only the fields travel back.
    """

    @F.arrow_udf(f"STRUCT<{fields}>")
    def from_text(texts: pa.Array) -> pa.Array:
        cuts = iter_chunk_slices(_estimate_row_sizes(texts), portion_bytes)
        return pa.concat_arrays([function(texts[cut]) for cut in cuts])

    limit_batch_bytes(docs.sparkSession)
    # A generator is computed once, however many filters later use its columns.
    added = F.inline(F.array(from_text(valid_utf8_text())))
    return docs.drop(*from_text.returnType.names).select("*", added)


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The rows that ``function`` makes of each portion of rows with a column ``text``."""

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in iter_chunk_slices(
                _estimate_row_sizes(batch["text"]), portion_bytes
            ):
                yield function(batch[cut])

    limit_batch_bytes(docs.sparkSession)
    return docs.mapInArrow(from_texts, schema)


def aggregate_texts(
    docs: DataFrame,
    function: Callable[[Iterator[pa.Array]], pa.RecordBatch],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The rows in which ``function`` sums up all the portions of texts that one task reads."""

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        yield function(
            texts[cut]
            for texts in columns
            for cut in iter_chunk_slices(_estimate_row_sizes(texts), portion_bytes)
        )

    limit_batch_bytes(docs.sparkSession)
    return docs.select(valid_utf8_text()).mapInArrow(from_texts, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by integer ``keys``, and give ``function`` many whole groups and their bounds at once.

    This spares small groups the cost of a call each. The caller must keep every group bounded.
    """

    def group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return find_group_offsets(*(batch[key].to_numpy() for key in keys))

    def from_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            bounds = group_bounds(batch)[:-1]
            unfinished = [batch[bounds[-1] :]]
            if bounds[-1]:
                yield from function(batch[: bounds[-1]], bounds)
        for batch in unfinished:
            yield from function(batch, group_bounds(batch))

    limit_batch_bytes(rows.sparkSession)
    return (
        repartition_by_keys(rows, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(from_groups, schema)
    )


def replicate_to_tiles(
    members: DataFrame, identity: str, n_stripes: Column
) -> DataFrame:
    """Deal a group's members into stripes, and copy each to every tile that pairs its stripe.

    Any two members meet in one tile, or in the tile of their stripe with itself, so a large group
    is compared by many tasks. Adds ``stripe`` and the tile's two stripes, ``low`` and ``high``.
    """
    stripe = F.pmod(F.xxhash64(identity), n_stripes).alias("stripe")
    paired = members.select("*", stripe, F.explode(F.sequence(F.lit(0), n_stripes - 1)))
    ends = {"low": F.least("stripe", "col"), "high": F.greatest("stripe", "col")}
    return paired.withColumns(ends).drop("col")


def _estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
