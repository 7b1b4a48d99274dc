"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in a single scan.

    All three counts are 0 for an empty table.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_nulls"),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )
