"""Convert epoch seconds to dates, ignoring the session time zone. Out-of-range values give null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def nearest_day(ts: Column) -> Column:
    """Round to the nearest UTC midnight and return its date. Noon rounds up to the next day."""
    days = F.floor((ts + SECONDS_PER_DAY / 2) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def utc_datetime(ts: Column) -> Column:
    """Return the UTC wall-clock time as a `TIMESTAMP_NTZ`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.try_multiply(F.expr("INTERVAL '1' SECOND"), ts)
