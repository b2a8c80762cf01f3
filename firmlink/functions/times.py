"""Date and ``timestamp_ntz`` expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace, trunc, when

# yyyyMMdd or yyyy-MM-dd; the calendar has no year zero.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}(?:[0-9]{4}|-[0-9]{2}-[0-9]{2})\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def written_date(text: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` or ``yyyy-MM-dd`` format; null for anything else."""
    digits = replace(text, lit("-"))
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def interval_since_epoch(timestamp_col: str) -> Column:
    """Return the interval from the Unix epoch to ``timestamp_col``. A numeric cast gives seconds."""
    return col(timestamp_col) - timestamp_literal(datetime(1970, 1, 1))


def is_loaded_since(cutoff: datetime) -> Column:
    """Check whether a raw row was ingested at or after ``cutoff``; false if ``ingested_at`` is null."""
    return coalesce(col("ingested_at") >= timestamp_literal(cutoff), lit(False))
