"""Casualty totals, severity bands and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity band thresholds: exactly 0 is Low, up to 10 Medium, up to 50 High.
SEVERITY_LOW = "Low"
SEVERITY_MEDIUM = "Medium"
SEVERITY_HIGH = "High"
SEVERITY_CRITICAL = "Critical"
MEDIUM_MAX = 10
HIGH_MAX = 50

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def casualties_strict(nkill="nkill", nwound="nwound") -> Column:
    """Killed plus wounded as a 64-bit sum; NULL when either is NULL."""
    return _col(nkill).cast("long") + _col(nwound).cast("long")


def casualties_filled(nkill="nkill", nwound="nwound") -> Column:
    """Killed plus wounded as a 64-bit sum with NULL read as 0."""
    return (F.coalesce(_col(nkill).cast("long"), F.lit(0).cast("long"))
            + F.coalesce(_col(nwound).cast("long"), F.lit(0).cast("long")))


def severity_band(total: Column | str, medium_max: int = MEDIUM_MAX,
                  high_max: int = HIGH_MAX, null_label: str = SEVERITY_CRITICAL) -> Column:
    """First match wins: 0 Low, <= medium_max Medium (negatives too), <= high_max High.

    Everything else is Critical; a NULL total takes ``null_label``.
    """
    t = _col(total)
    return (F.when(t.isNull(), F.lit(null_label))
            .when(t == 0, F.lit(SEVERITY_LOW))
            .when(t <= medium_max, F.lit(SEVERITY_MEDIUM))
            .when(t <= high_max, F.lit(SEVERITY_HIGH))
            .otherwise(F.lit(SEVERITY_CRITICAL)))


def month_label(month: Column | str) -> Column:
    """Jan to Dec for 1 to 12 by value, Unknown for anything else."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m)).otherwise(F.lit("Unknown"))


def enrich(df, processed_at: Column | None = None):
    """Add casualties, severity_level and processed_timestamp to decoded events.

    processed_timestamp defaults to the current time, which Spark evaluates once per
    query execution, so every row of a micro-batch shares one value.
    """
    strict = casualties_strict()
    return (df.withColumn("casualties", strict)
              .withColumn("severity_level", severity_band(F.col("casualties")))
              .withColumn("processed_timestamp",
                          processed_at if processed_at is not None else F.current_timestamp()))
