"""Text and time column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of event and key timestamps: whole seconds, no zone.
SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The same layout as a regular expression, used to insist on exactly that form.
SECOND_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_REGEX = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """A double as its shortest decimal text with at least one fraction digit.

    ``12.0`` stays ``'12.0'`` and ``12345678.9`` becomes ``'12345678.9'`` rather
    than the scientific form ``'1.23456789E7'`` that a plain cast gives for very
    large or very small magnitudes.
    """
    x = _col(c)
    plain = F.regexp_replace(F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), "0+$", ""), r"\.$", ".0")
    a = F.abs(x)
    scientific = (a >= F.lit(1e7)) | ((a < F.lit(1e-3)) & (x != 0))
    return F.when(scientific & plain.isNotNull(), plain).otherwise(x.cast("string"))


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; NULL unless the text has exactly that form."""
    s = _col(c)
    return F.when(s.rlike(SECOND_REGEX), F.try_to_timestamp(s, F.lit(SECOND_PATTERN)))


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless the text has exactly that form and is a real date."""
    s = _col(c)
    return F.when(s.rlike(DATE_REGEX), F.try_to_date(s, "yyyy-MM-dd"))


def second_text(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (fraction cut)."""
    return F.date_format(_col(c), SECOND_PATTERN)


def hour_start(day: Column | str, hour: Column | str) -> Column:
    """A date (or ``yyyy-MM-dd`` text) at midnight plus a number of hours, as a timestamp."""
    midnight = F.to_date(_col(day)).cast("timestamp")
    return F.timestamp_add("HOUR", _col(hour), midnight)


def midnight(day: Column | str) -> Column:
    """A date at 00:00:00 as a timestamp."""
    return F.to_date(_col(day)).cast("timestamp")
