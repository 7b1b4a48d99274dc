"""Incrementally maintain totals over a detail table by applying each batch's deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.execution import materialize
from quayside.operators.joins import get_distinct_keys
from quayside.sinks.keyed import KeyedTable


def merge_and_update_totals(
    details: KeyedTable, upserts: DataFrame, totals: KeyedTable, deltas: DataFrame
) -> None:
    """Merge ``upserts`` into ``details`` and apply their ``deltas`` to ``totals`` exactly once.

    ``deltas`` has the columns of ``totals`` and any number of rows per group. A group is deleted
    when all its measures sum to zero.

    The totals are written first, labelled with the number of the last write to ``details``. If an
    interrupted batch is retried, either the label shows that its deltas were already applied, or
    the details were written too and the batch produces no deltas.
    """
    apply_deltas_once(totals, deltas, f"after{details.last_write().number}")
    details.merge(upserts)


def apply_deltas_once(totals: KeyedTable, deltas: DataFrame, label: str) -> None:
    """Add ``deltas`` to ``totals`` under ``label``, unless the last write already has that label."""
    if totals.last_write().label != label:
        deltas = deltas.select(*totals.schema.names)
        if totals.exists():
            deltas = deltas.unionByName(
                totals.find(get_distinct_keys(deltas, totals.keys))
            )
        measures = [field for field in totals.schema if field.name not in totals.keys]
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        updated_totals = materialize(deltas.groupBy(*totals.keys).agg(*sum_exprs))
        nonzero_totals = updated_totals.filter(
            " OR ".join(f"{field.name} <> 0" for field in measures)
        )
        totals.merge(nonzero_totals, cleared=updated_totals, label=label)
