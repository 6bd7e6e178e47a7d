"""Calendar expressions: period labels, strict date parsing and UTC epochs.

Timestamps are compared through epoch microseconds so that results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000

# A date key must look exactly like an ISO calendar date.
_DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end(d: ColumnOrName) -> Column:
    """Label of the Tuesday-to-Monday week holding ``d``: the first Monday on
    or after it, so a Monday closes its own week."""
    return F.next_day(F.date_sub(_col(d), 1), "Mon")


def month_end(d: ColumnOrName) -> Column:
    """Last calendar day of the month holding ``d``."""
    return F.last_day(_col(d))


def parse_date_key(key: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL for other shapes and impossible days
    such as ``2024-02-30``."""
    k = _col(key)
    return F.when(k.rlike(_DATE_KEY_PATTERN), F.try_to_date(k, "yyyy-MM-dd"))


def date_epoch_micros(d: ColumnOrName) -> Column:
    """Midnight UTC of a DATE as epoch microseconds."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
