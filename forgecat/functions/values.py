"""Scalar conversions: empty text, RFC 3339 times, rounding, overlaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# The zero time of the forge's API, which means "no time".
ZERO_TIME = "0001-01-01T00:00:00Z"


def null_if_empty(c: Column) -> Column:
    """'' becomes NULL."""
    return F.nullif(c, F.lit(""))


def utc_or_null(text: Column) -> Column:
    """RFC 3339 text to a UTC wall-clock TIMESTAMP_NTZ. NULL, unparseable
    text and the zero time give NULL. The offset in the text decides the
    instant, so the session time zone does not matter."""
    ts = F.try_to_timestamp(text)
    micros = F.unix_micros(ts)
    zero = F.unix_micros(F.to_timestamp(F.lit(ZERO_TIME)))
    ntz = F.timestamp_add("MICROSECOND", micros, epoch_ntz())
    return F.when(micros.isNotNull() & (micros != zero), ntz)


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970 of a UTC TIMESTAMP_NTZ, fractions kept."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts_ntz) / F.lit(1_000_000.0)


def round_scaled(x: Column, places: int) -> Column:
    """Multiply by 10^places, round half away from zero, divide back.

    This is not the same as ``round(x, places)``: for 29/200 the product is
    14.499999999999998 and rounds to 14, so the result is 0.14."""
    scale = float(10 ** places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def overlap_ints(a_lo: Column, a_hi: Column, b_lo: Column, b_hi: Column) -> Column:
    """Size of the intersection of two inclusive integer ranges, as BIGINT."""
    lo = F.greatest(a_lo.cast("long"), b_lo.cast("long"))
    hi = F.least(a_hi.cast("long"), b_hi.cast("long"))
    return F.greatest(F.lit(0).cast("long"), hi - lo + F.lit(1))


def overlap_days(a_lo: Column, a_hi: Column, b_lo: Column, b_hi: Column) -> Column:
    """Number of days shared by two inclusive date ranges, as INT."""
    d = F.datediff(F.least(a_hi, b_hi), F.greatest(a_lo, b_lo)) + F.lit(1)
    return F.greatest(F.lit(0), d)


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def as_ntz(value) -> Column:
    """A literal TIMESTAMP_NTZ from text such as '2026-07-06 00:00:00'."""
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value) -> Column:
    return F.lit(str(value)).cast("date")
