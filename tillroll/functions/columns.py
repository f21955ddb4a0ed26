"""Small column expressions shared by the jobs (all built-in, JVM-side)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import ORDER_UUID_PREFIX, PAID_STATUSES


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text; None gives NULL.

    Going through text keeps the value independent of the Python and session
    time zones.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def line_value(price: Column, quantity: Column) -> Column:
    """Price times quantity: decimal(18,0) x int gives decimal(29,0)."""
    return price * quantity


def line_margin(selling: Column, delivery: Column, quantity: Column) -> Column:
    """(selling - delivery) x quantity: decimal(30,0); negative margins are kept."""
    return (selling - delivery) * quantity


def is_paid(status: Column) -> Column:
    """True for the paid statuses; false for unpaid and unknown ones (never NULL)."""
    return F.coalesce(status.isin(*PAID_STATUSES), F.lit(False))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def order_uuid_for(order_id: Column) -> Column:
    """Repeatable order number: fixed prefix, then the id as 12 lower-case hex digits."""
    return F.concat(F.lit(ORDER_UUID_PREFIX), F.format_string("%012x", order_id))


def text_length(col: Column) -> Column:
    """Length in characters (code points, so a decomposed accent counts twice)."""
    return F.char_length(col)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, treating two NULLs as equal."""
    return ~a.eqNullSafe(b)
