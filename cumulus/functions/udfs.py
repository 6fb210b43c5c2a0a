"""User scalar functions: Arrow-batched pandas UDFs, callable from the
DataFrame API and by name from SQL.

Built-in expressions stay the default; a user function is for logic that the
built-ins cannot express.  Functions are shipped to the executors by value,
so the executors need nothing installed beyond pandas and pyarrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Browser families recognised in user-agent text; later matches win, so the
# more specific tokens come last.
BROWSER_TOKENS = [("Safari/", "safari"), ("Chrome/", "chrome"), ("Browser/", "generic"),
                  ("Firefox/", "firefox"), ("Edg/", "edge"), ("bot", "bot")]


def browser_family(agents: pd.Series) -> pd.Series:
    """Browser family from user-agent text (vectorised over an Arrow batch)."""
    text = agents.fillna("")
    family = pd.Series("other", index=agents.index, dtype=object)
    for needle, name in BROWSER_TOKENS:
        family = family.mask(text.str.contains(needle, regex=False), name)
    return family.where(agents.notna(), None)


def register_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                      return_type: str = "string"):
    """Wrap a pandas Series -> Series function as a pandas UDF, register it for
    SQL under ``name`` and return the column function."""
    module = sys.modules.get(fn.__module__)
    if module is not None and fn.__module__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf
