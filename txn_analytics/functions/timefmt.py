"""UTC calendar arithmetic and text rendering for timestamp columns.

Spark renders and truncates timestamps in the session time zone. Reports here are defined
in UTC whatever the session says, so these helpers work on epoch microseconds, which do not
depend on any zone. All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    m = _micros(ts)
    day = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def truncate_micros(ts: Column, unit_micros: int) -> Column:
    """The instant truncated to a multiple of ``unit_micros`` since the epoch (UTC boundaries)."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _clock_parts(ts: Column) -> tuple[Column, Column]:
    """(``yyyy-MM-dd``, ``HH:mm:ss``) of the instant in UTC."""
    m = _micros(ts)
    tod = F.pmod(m, F.lit(MICROS_PER_DAY))
    secs = F.floor(tod / F.lit(MICROS_PER_SECOND))
    hh = F.floor(secs / 3600)
    mm = F.floor(F.pmod(secs, F.lit(3600)) / 60)
    ss = F.pmod(secs, F.lit(60))
    clock = F.concat_ws(":", _two(hh), _two(mm), _two(ss))
    return utc_date(ts).cast("string"), clock


def _fraction_micros(ts: Column) -> Column:
    return F.pmod(_micros(ts), F.lit(MICROS_PER_SECOND))


def utc_text_trimmed(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` in UTC, fraction without trailing zeros, none when zero.

    This is how a timestamp prints when cast to text in a UTC session.
    """
    day, clock = _clock_parts(ts)
    frac = _fraction_micros(ts)
    frac_text = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    base = F.concat(day, F.lit(" "), clock)
    return F.when(ts.isNull(), F.lit(None)).when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), frac_text)
    )


def utc_text_iso(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.SSS|.SSSSSS]Z`` in UTC.

    No fraction when it is zero, three digits for whole milliseconds, six otherwise, so the
    text names the instant exactly and as briefly as a producer would write it.
    """
    day, clock = _clock_parts(ts)
    frac = _fraction_micros(ts)
    base = F.concat(day, F.lit("T"), clock)
    millis = F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")
    micros = F.lpad(frac.cast("string"), 6, "0")
    body = (
        F.when(frac == 0, base)
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(base, F.lit("."), millis))
        .otherwise(F.concat(base, F.lit("."), micros))
    )
    return F.when(ts.isNull(), F.lit(None)).otherwise(F.concat(body, F.lit("Z")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (_micros(later) - _micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
