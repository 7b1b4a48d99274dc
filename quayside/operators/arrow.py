"""Apply a Python function to a single column in Arrow batches."""

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Inputs and results use several times more memory as Python objects than they do in Arrow.
CHUNK_BYTES = 256 << 10
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "7m")


def map_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    data_type: str,
    func: Callable[[Any], Any],
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, computed by applying ``func`` to each value.

    This step is opaque to the optimizer, so filter rows and prune columns first. A task holds
    Python objects for about ``CHUNK_BYTES`` of rows at a time, or for a single larger row.
    """
    output_field = StructField(output_col, DataType.fromDDL(data_type))
    arrow_type = to_arrow_type(output_field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows > 1 and batch.nbytes > CHUNK_BYTES:
                midpoint = batch.num_rows // 2
                yield from map_batches(iter([batch[:midpoint], batch[midpoint:]]))
                continue
            results = pa.array(
                [func(value) for value in batch[input_col].to_pylist()], arrow_type
            )
            yield batch.append_column(output_col, results).drop_columns(input_col)

    limit_batch_bytes(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != input_col]
    return df.mapInArrow(map_batches, StructType([*passthrough_fields, output_field]))
