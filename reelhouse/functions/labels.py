"""Report labels: compact counts, fixed decimals, month and year.

Decimal places are rounded the way the report has always shown them: the
value, taken as the nearest double, is rounded to the nearest number with
that many decimals and exact ties go to the even digit (so 2500 users show
as ``2K`` and 0.15 shows as ``0.1``, because 0.15 is stored slightly below
it). That rule depends on the exact binary value, which Spark's decimal
rounding does not see, so the formatting runs as one vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.functions.numeric import utc_date
from reelhouse.session import ensure_workers_can_import

MISSING = "—"  # em dash shown for a missing value


@F.pandas_udf(StringType())
def _fixed(values: pd.Series, decimals: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or pd.isna(v) else f"{v:.{int(d)}f}"
                      for v, d in zip(values, decimals)], dtype=object)


def fixed(value: Column, decimals: int) -> Column:
    """``value`` with exactly ``decimals`` decimals (half-even on the binary value)."""
    active = SparkSession.getActiveSession()
    if active is not None:
        ensure_workers_can_import(active)
    return _fixed(value.cast("double"), F.lit(decimals))


def compact_count(n: Column) -> Column:
    """1,900,000 → ``1.9M``; 45,000 → ``45K``; 999 → ``999``; null → em dash."""
    label = (F.when(n >= 1_000_000, F.concat(fixed(n / 1_000_000, 1), F.lit("M")))
             .when(n >= 1_000, F.concat(fixed(n / 1_000, 0), F.lit("K")))
             .otherwise(n.cast("string")))
    return F.coalesce(label, F.lit(MISSING))


def month_year(ts: Column) -> Column:
    """``Apr 2013`` for an instant, in UTC."""
    return F.date_format(utc_date(ts), "MMM yyyy")


def or_missing(label: Column) -> Column:
    return F.coalesce(label, F.lit(MISSING))
