"""Reusable column expressions.

Everything here is a composition of `pyspark.sql.functions`, so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The account that stands for money entering or leaving the bank.
EXTERNAL = "external"

# Money is summed as an exact decimal. Amounts arrive as doubles with up to 17
# significant digits; 18 fractional and 20 integral digits hold them and their sums.
MONEY = DecimalType(38, 18)

# Amounts from here on are never posted: a double of this size no longer holds cents, and
# below it sums of thousands of amounts, however large, fit into MONEY.
TOO_LARGE = 10 ** 15

# Log order of a record: record time, then its position in the log.
LOG_ORDER = ("ts", "partition", "offset")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_external(c: str | Column) -> Column:
    """True when the account text equals `external` ignoring case (no trimming)."""
    return F.lower(col(c)) == F.lit(EXTERNAL)


def is_kept_account(c: str | Column) -> Column:
    """A ledger account: not null and not the external account."""
    c = col(c)
    return c.isNotNull() & ~F.coalesce(is_external(c), F.lit(False))


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal (shortest decimal text of the double). Null if
    it is TOO_LARGE or more, infinite or not a number: such amounts are never posted, and
    `transfers.unpostable` and `decode.unpostable_legs` list their records."""
    value = col(c).try_cast(MONEY)
    return F.when(F.abs(value) < TOO_LARGE, value)


def money_sum(*values: str | Column) -> Column:
    """The exact sum of money values, nulls counting as 0. Adding two decimals of the
    widest precision drops a digit of scale, so the parts are one digit narrower."""
    part = DecimalType(MONEY.precision - 1, MONEY.scale)
    total = F.lit(0).cast(part)
    for v in values:
        total = (total + F.coalesce(col(v).cast(part), F.lit(0).cast(part))).cast(part)
    return total.cast(MONEY)


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def log_position(*cols: str) -> Column:
    """A struct that orders records in log order; used with max_by/min_by."""
    return F.struct(*[F.col(c) for c in (cols or LOG_ORDER)])


def _floor_micros(c: str | Column, unit: int) -> Column:
    micros = F.unix_micros(col(c))
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date((_floor_micros(c, 86_400_000_000) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(_floor_micros(c, 3_600_000_000))


def slot_start(c: str | Column, length: dt.timedelta) -> Column:
    """Start of the slot holding a timestamp, where time since 1970 is cut into slots of a length."""
    return F.timestamp_micros(_floor_micros(c, length // dt.timedelta(microseconds=1)))


def floor_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from `earlier` to `later`, rounded toward negative infinity."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def utf8_text(c: str | Column) -> Column:
    """Bytes read as UTF-8; each maximal invalid subsequence becomes U+FFFD."""
    return F.make_valid_utf8(col(c).cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    return F.is_valid_utf8(col(c).cast("string"))


def be_double(c: str | Column) -> Column:
    """Eight bytes read as a big-endian IEEE-754 double; null for any other length.

    The bits are split into sign, exponent and fraction from their hex text and the
    value is rebuilt with exact power-of-two arithmetic, so every bit pattern (NaN,
    infinities, subnormals, text that happens to be 8 bytes) decodes as Java would.
    """
    h = F.hex(col(c))
    top = F.conv(F.substring(h, 1, 3), 16, 10).cast("int")
    frac = F.conv(F.substring(h, 4, 13), 16, 10).cast("long").cast("double")
    sign = F.when(top >= 2048, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.pmod(top, F.lit(2048))
    normal = (F.lit(1.0) + frac * F.lit(2.0 ** -52)) * F.pow(F.lit(2.0), exp - 1023)
    subnormal = frac * F.lit(2.0 ** -1074)
    value = (
        F.when(exp == 2047, F.when(frac == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, subnormal)
        .otherwise(normal)
    )
    return F.when(F.octet_length(col(c)) == 8, sign * value)


def window_key(region: str | Column, start: str | Column, end: str | Column) -> Column:
    """The text key of a windowed record: `[key@startMs/endMs]` in epoch milliseconds."""
    return F.concat(
        F.lit("["), col(region), F.lit("@"),
        F.unix_millis(col(start)).cast("string"), F.lit("/"),
        F.unix_millis(col(end)).cast("string"), F.lit("]"),
    )


def be_long(c: str | Column) -> Column:
    """Eight bytes read as a big-endian signed long; null for any other length."""
    return F.when(F.octet_length(col(c)) == 8, F.conv(F.hex(col(c)), 16, -10).cast("long"))


def long_bytes(c: str | Column) -> Column:
    """A long as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(col(c).cast("long")), 16, "0"))


def double_bytes(c: str | Column) -> Column:
    """A double as its 8 big-endian IEEE-754 bytes."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), col(c).cast("double"))
    return F.when(col(c).isNotNull(), long_bytes(bits.cast("long")))


def iso_utc(c: str | Column) -> Column:
    """ISO-8601 UTC text with microseconds and a trailing Z, whatever the session
    time zone (built from epoch microseconds, not from a zoned formatter)."""
    micros = F.unix_micros(col(c))
    day_us = F.lit(86_400_000_000)
    rem = F.pmod(micros, day_us)
    days = ((micros - rem) / day_us).cast("int")

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    hh = (rem / F.lit(3_600_000_000)).cast("long")
    mm = (F.pmod(rem, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long")
    ss = (F.pmod(rem, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long")
    us = F.pmod(rem, F.lit(1_000_000))
    text = F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), two(hh), F.lit(":"), two(mm), F.lit(":"),
                    two(ss), F.lit("."), F.lpad(us.cast("string"), 6, "0"), F.lit("Z"))
    return F.when(col(c).isNotNull(), text)
