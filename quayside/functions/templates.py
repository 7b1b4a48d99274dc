"""Render text templates from column values."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with its field; ``{{`` and ``}}`` escape braces.

    Values are inserted verbatim and never expanded as templates. Nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"The template names {{{name}}}; its fields are {sorted(fields)}."
            )
        parts.append(fields[name])
    return F.concat_ws("", *parts)
