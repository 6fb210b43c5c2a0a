"""IP-range lookups as an equi-join on address blocks plus a range test.

Ranges never overlap, so splitting each range into the /16 blocks it covers
yields at most (ranges + 65,536) rows; addresses join on their block, then
the inclusive range test picks the one matching range.  This replaces a
nested-loop range join with a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import ipv4_to_long

BLOCK_BITS = 16


def range_blocks(ranges: DataFrame, attrs: list[str], low: str = "ip_from", high: str = "ip_to") -> DataFrame:
    """Each range once per /16 block it touches: the table that ``block_lookup`` joins."""
    blocks = F.sequence(F.shiftright(F.col(low), BLOCK_BITS), F.shiftright(F.col(high), BLOCK_BITS))
    return ranges.select(F.explode(blocks).alias("_block"), F.col(low).alias("_lo"), F.col(high).alias("_hi"),
                         *[F.col(a).alias(f"_r_{a}") for a in attrs])


def block_lookup(df: DataFrame, ip: str, blocks: DataFrame) -> DataFrame:
    """Left join of ``df`` to the range holding its dotted IPv4 ``ip``.

    Rows with NULL, IPv6 or malformed addresses, or no matching range, get
    NULL attributes.  Spark broadcasts the blocks where their size allows it.
    """
    keyed = df.withColumn("_ip_value", ipv4_to_long(F.col(ip))).withColumn(
        "_ip_block", F.shiftright(F.col("_ip_value"), BLOCK_BITS))
    cond = ((keyed["_ip_block"] == blocks["_block"])
            & (keyed["_ip_value"] >= blocks["_lo"]) & (keyed["_ip_value"] <= blocks["_hi"]))
    attrs = [c for c in blocks.columns if c.startswith("_r_")]
    return keyed.join(blocks, cond, "left").select(*df.columns, *[F.col(c).alias(c[3:]) for c in attrs])


def ip_range_lookup(df: DataFrame, ip: str, ranges: DataFrame, attrs: list[str]) -> DataFrame:
    """``block_lookup`` straight from a range table."""
    return block_lookup(df, ip, range_blocks(ranges, attrs))


def location_json(country: Column, state: Column, city: Column) -> Column:
    """{"country", "state", "city"} JSON for a matched range (NULL region as ''),
    '{}' when unmatched."""
    obj = F.to_json(F.struct(country.alias("country"), F.coalesce(state, F.lit("")).alias("state"),
                             city.alias("city")))
    return F.when(country.isNotNull(), obj).otherwise(F.lit("{}"))
