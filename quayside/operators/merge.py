"""Upsert, update and merge rows by key.

``upsert`` and ``update_by_key`` expect one change per key and return only the affected rows, ready
for ``KeyedTable.merge``. The rest of the table is not rewritten.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_latest


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    overwrite: Collection[str],
    unless_null: Collection[str] = (),
) -> DataFrame:
    """Return the rows to write when upserting ``changes``, which are full rows, into ``target``.

    New keys are inserted as is. For existing keys, ``overwrite`` columns are always updated and
    ``unless_null`` columns are updated only if the new value is not null. All other columns keep
    their existing values, including nulls.
    """

    def merge_column(name: str) -> Column:
        if name == key or name in overwrite:
            return F.col(name)
        if name in unless_null:
            return F.coalesce(name, f"known.{name}").alias(name)
        return F.nvl2("known", f"known.{name}", name).alias(name)

    existing = target.select(key, F.struct("*").alias("known"))
    return changes.join(existing, key, "left").select(
        *map(merge_column, target.columns)
    )


def update_by_key(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the matched ``target`` rows with ``changes`` applied. Unmatched keys are ignored."""
    return target.drop(*[name for name in changes.columns if name != key]).join(
        changes, key
    )


def merge_layers(layers: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key from the last layer containing it, with its name in ``origin``."""
    tagged_layers = [
        layer.withColumns({"origin": F.lit(name), "layer": F.lit(priority)})
        for priority, (name, layer) in enumerate(layers.items())
    ]
    return keep_latest(
        reduce(DataFrame.unionByName, tagged_layers), keys, ["layer"]
    ).drop("layer")
