"""RFC 4180 CSV reader: header row, quotes escaped by doubling, and no whitespace trimming.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. This reader first counts the quotes in each split. The parity
of the quote count in the preceding splits gives that state, so multiline files can be read in
parallel. This costs one shuffle of the lines, so Spark's built-in reader is used for files that
need no splitting or that it can split itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.execution import get_max_partition_bytes, with_expensive_column

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRICT_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SPLIT_COLUMNS = ["file", "start", "length"]


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder in parallel splits. Empty fields are read as null.

    Each file's line ending (LF or CRLF) is detected from its header. A header or value that does
    not match ``schema`` fails the read instead of producing nulls. An unclosed quote, or a quote
    in an unquoted field, also fails the read if it would merge lines.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV source at {path}")
    lines = _read_lines(spark, path)
    split_stats = lines.groupBy(*_SPLIT_COLUMNS).agg(
        F.expr("count_if(is_odd) AS n_odd"),
        F.expr("min_by(endswith(line, '\\r'), if(start = 0, place, NULL)) AS has_cr"),
    )
    is_large_expr = f"max(start + length) > {get_max_partition_bytes(spark)}"
    layout = split_stats.selectExpr(
        "min(has_cr)", "max(has_cr)", "max(n_odd) > 0", is_large_expr
    )
    all_crlf, any_crlf, is_multiline, is_large = map(bool, layout.first())
    if all_crlf != any_crlf or (is_multiline and is_large):
        return _parse_records(
            _assemble_records(lines, split_stats), path, StructType.fromDDL(schema)
        )
    options = {
        **_STRICT_OPTIONS,
        "lineSep": "\r\n" if all_crlf else "\n",
        "multiLine": is_multiline,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split, its position (``place``) and its quote-count parity."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "monotonically_increasing_id() AS place",
        "value AS line",
        "regexp_count(value, '\"') % 2 = 1 AS is_odd",
    )


def _assemble_records(lines: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Concatenate lines into records, first within each split and then across splits."""
    split_window = Window.partitionBy("file").orderBy("start")
    split_states = split_stats.select(
        *_SPLIT_COLUMNS,
        (F.sum("n_odd").over(split_window) - F.col("n_odd")).alias("n_odd_before"),
        F.max("has_cr").over(split_window).alias("has_cr"),
    )
    n_odd_before = F.coalesce(
        "n_odd_before", F.raise_error("The CSV files were split in two ways.")
    )
    line_window = Window.partitionBy(*_SPLIT_COLUMNS).orderBy("place")
    fragments = (
        lines.join(split_states, _SPLIT_COLUMNS, "left")
        .withColumn(
            "ends_inside",
            (n_odd_before + F.count_if("is_odd").over(line_window)) % 2 == 1,
        )
        .withColumn(
            "number", F.count_if(F.expr("ends_inside = is_odd")).over(line_window)
        )
        .groupBy(*_SPLIT_COLUMNS, "number", "has_cr")
        .agg(
            F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY place) AS text"),
            F.expr("number = 0 OR max_by(ends_inside, place) AS is_part"),
        )
        .withColumn("is_header", F.expr("start = 0 AND number = 1"))
    )
    # A split has at most two partial records: the end of one and the start of another.
    fragment_window = Window.partitionBy("file").orderBy("start", "number")
    cross_split_records = (
        fragments.filter("is_part")
        .withColumn("record", F.count_if(F.col("number") > 0).over(fragment_window))
        .groupBy("file", "record", "has_cr")
        .agg(
            F.expr(
                "listagg(text, '\\n') WITHIN GROUP (ORDER BY start, number) AS text"
            ),
            F.expr("max(is_header) AS is_header"),
        )
    )
    records = fragments.filter("NOT is_part").unionByName(
        cross_split_records, allowMissingColumns=True
    )
    strip_cr_expr = "if(has_cr AND endswith(text, '\\r'), left(text, length(text) - 1), text) AS text"
    return records.selectExpr(strip_cr_expr, "is_header").filter("text <> ''")


def _parse_records(records: DataFrame, path: str, schema: StructType) -> DataFrame:
    def parse_fields(schema_ddl: str) -> Column:
        return F.from_csv("text", schema_ddl, _STRICT_OPTIONS)

    header = parse_fields(", ".join(f"`{name}` STRING" for name in schema.names))
    header_matches = F.array([F.lower(header[name]) for name in schema.names]) == F.lit(
        [name.lower() for name in schema.names]
    )
    has_invalid_quotes = F.col("text").contains("\n") & ~F.col("text").rlike(
        _RECORD_PATTERN
    )
    row = (
        F.when(has_invalid_quotes, F.raise_error(f"A quote is out of place in {path}"))
        .when(~F.col("is_header"), parse_fields(schema.toDDL()))
        .otherwise(
            F.assert_true(header_matches, f"A header in {path} is not {schema.names}")
        )
    )
    return (
        with_expensive_column(records, "row", row)
        .filter("row IS NOT NULL")
        .select("row.*")
    )
