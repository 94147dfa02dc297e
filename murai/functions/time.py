"""Creation-time parsing and local-time keys.

The feed writes times like ``Sat Apr 30 16:00:00 +0000 2016``. The weekday is
not checked, the offset is honoured, and anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the feed's creation time after the three-letter weekday and its space.
CREATED_AT_TAIL = "MMM dd HH:mm:ss Z yyyy"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
LOCAL_OFFSET_HOURS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(col) -> Column:
    """UTC instant of a creation-time text, NULL when it has another form."""
    c = _col(col)
    return F.when(
        c.rlike("^[A-Za-z]{3} "),
        F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(CREATED_AT_TAIL)),
    )


def _offset_zone(offset_hours: int) -> str:
    sign = "+" if offset_hours >= 0 else "-"
    return f"{sign}{abs(offset_hours):02d}:00"


def local_time(instant, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Wall-clock time at a fixed offset from UTC, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(_offset_zone(offset_hours)),
                              _col(instant).cast("timestamp_ntz"))


def time_keys(local) -> dict[str, Column]:
    """hour_id, month_id (yyyyMM) and date_id (yyyyMMdd) of a local time."""
    lt = _col(local)
    return {
        "hour_id": F.hour(lt).cast("int"),
        "month_id": F.date_format(lt, "yyyyMM").cast("int"),
        "date_id": F.date_format(lt, "yyyyMMdd").cast("int"),
    }


def iso_utc(instant) -> Column:
    """UTC text with six fraction digits and a trailing Z."""
    return F.date_format(local_time(instant, 0), ISO_UTC)
