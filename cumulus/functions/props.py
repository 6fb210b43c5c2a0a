"""Property bags for graph rows: string maps and JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_text(value: Column) -> Column:
    """Decimal text of a numeric value without a fraction (NULL stays NULL)."""
    return value.cast("bigint").cast("string")


def prop_map(**props: Column) -> Column:
    """map<string,string> with one key per keyword; every value cast to text."""
    pairs = []
    for key, value in props.items():
        pairs += [F.lit(key), value.cast("string")]
    return F.create_map(*pairs)


def prop_json(**props: Column) -> Column:
    """JSON object text with one key per keyword; NULL values kept as JSON null."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in props.items()]),
                     {"ignoreNullFields": "false"})
