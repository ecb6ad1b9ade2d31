"""Date and time expressions that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def truncate_to_utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp_col, _HOUR_MICROS))


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_floor_micros(timestamp_col, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def on_dates(dates: Iterable[dt.date], column: str = "trade_date") -> Column:
    """Build a ``column IN dates`` predicate, using literals so it is pushed down to the Parquet scan."""
    literals = _format_date_literals(dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def between(start_date: dt.date, end_date: dt.date) -> Column:
    """Build an inclusive ``trade_date`` range predicate, using literals so it is pushed down to the Parquet scan."""
    return expr(
        f"trade_date >= {_format_date_literals([start_date])} AND trade_date <= {_format_date_literals([end_date])}"
    )


def add_days_clamped(day: dt.date, days: int) -> dt.date:
    """Add ``days`` to a date, clamping the result to the supported date range."""
    return dt.date.fromordinal(
        min(max(day.toordinal() + days, 1), dt.date.max.toordinal())
    )


def date_array(dates: Iterable[dt.date]) -> Column:
    """Return ``dates`` as a sorted array literal."""
    return expr(f"cast(array({_format_date_literals(dates)}) AS array<date>)")


def _format_date_literals(dates: Iterable[dt.date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))


def _floor_micros(timestamp_col: str, interval_micros: int) -> Column:
    micros = unix_micros(timestamp_col)
    return micros - pmod(micros, lit(interval_micros))
