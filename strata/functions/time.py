"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def parse_utc_time(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC instant; NULL for any other text or a non-existent time."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(ORDER_TIME_PATTERN), parsed)


def tick_text(seconds: Column, start: str = "2024-01-01 00:00:00") -> Column:
    """``start`` plus ``seconds`` as text 'yyyy-MM-dd HH:mm:ss', by wall-clock arithmetic with no time zone."""
    origin = F.lit(start).cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("SECOND", seconds, origin), "yyyy-MM-dd HH:mm:ss")
