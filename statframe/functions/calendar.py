"""Calendar features of epoch times, computed in UTC.

The features are derived with integer arithmetic on the epoch value and
``date_from_unix_date``, so they do not depend on the session time zone.
They are defined once as SQL text: DataFrame code uses them as column
expressions, and saved ML pipelines carry them inside a ``SQLTransformer``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MILLIS = {"ms": 1, "s": 1000}

TIME_FEATURES = ["hour", "day", "month", "day_of_week"]


def time_feature_sql(col: str = "timestamp", unit: str = "ms") -> dict[str, str]:
    """SQL expressions for hour (0-23), day (of month), month and day_of_week (Sunday 1)."""
    if unit not in _UNIT_MILLIS:
        raise ValueError(f"unit must be one of {sorted(_UNIT_MILLIS)}, not {unit!r}")
    ms = f"(CAST(`{col}` AS BIGINT) * {_UNIT_MILLIS[unit]})"
    days = f"CAST(floor({ms} / 86400000) AS INT)"
    return {
        "hour": f"CAST(pmod(floor({ms} / 3600000), 24) AS INT)",
        "day": f"CAST(dayofmonth(date_from_unix_date({days})) AS INT)",
        "month": f"CAST(month(date_from_unix_date({days})) AS INT)",
        # 1970-01-01 was a Thursday, which is 5 when Sunday is 1.
        "day_of_week": f"CAST(pmod({days} + 4, 7) + 1 AS INT)",
    }


def time_feature_columns(col: str = "timestamp", unit: str = "ms") -> dict[str, Column]:
    """The features of :func:`time_feature_sql` as column expressions.

    Rows whose epoch is in another unit than declared keep their literal
    reading (for example epoch seconds read as milliseconds land in 1970);
    nothing is dropped or repaired.
    """
    return {name: F.expr(sql) for name, sql in time_feature_sql(col, unit).items()}


def epoch_to_timestamp_column(epoch: Column, unit: str = "ms") -> Column:
    """1970-01-01 00:00:00 UTC plus the epoch value in the given unit.

    The unit is explicit: reading milliseconds as seconds would push every
    date some fifty thousand years ahead.
    """
    if unit == "ms":
        return F.timestamp_millis(epoch.cast("bigint"))
    if unit == "s":
        return F.timestamp_seconds(epoch.cast("bigint"))
    raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")
