"""Activity bitmaps: 32 days of activity packed in one 64-bit integer.

Bit ``31 - k`` is set when the entity was active ``k`` days before the as-of
day, so the as-of day is the top bit of the low 32 and the oldest day is bit 0.
Longs are used throughout: a 32-bit int would sign-extend the top bit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 32
# Days D-6..D (bits 31..25) and days D-13..D-7 (bits 24..18).
WEEK_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def datelist_to_bits(dates: Column, as_of: dt.date | Column, width: int = WIDTH) -> Column:
    """Fold an array of dates into the bitmap as of ``as_of``.

    Dates outside the ``width``-day window (or after ``as_of``) add nothing;
    repeated dates set their bit once.  Runs per row with no join or shuffle.
    """
    day = F.lit(as_of) if isinstance(as_of, dt.date) else as_of

    def bit(acc, d):
        k = F.datediff(day, d)
        return acc.bitwiseOR(
            F.when((k >= 0) & (k < width),
                   F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(width - 1) - k))
             .otherwise(F.lit(0).cast("bigint")))

    return F.aggregate(F.coalesce(dates, F.array().cast("array<date>")),
                       F.lit(0).cast("bigint"), bit)


def masked_count(bits: Column, mask: int) -> Column:
    return F.bit_count(bits.bitwiseAND(F.lit(mask).cast("bigint"))).cast("int")


def activity_metrics(bits: Column) -> dict[str, Column]:
    """Monthly / weekly / previous-week activity flags and day counts of a bitmap."""
    return {
        "is_monthly_active": bits != 0,
        "l32": F.bit_count(bits).cast("int"),
        "is_weekly_active": bits.bitwiseAND(F.lit(WEEK_MASK).cast("bigint")) != 0,
        "l7": masked_count(bits, WEEK_MASK),
        "is_active_previous_week": bits.bitwiseAND(F.lit(PREVIOUS_WEEK_MASK).cast("bigint")) != 0,
    }
