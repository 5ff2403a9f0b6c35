"""Scalar column functions for hourly station readings.

All are compositions of built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The temperature value that stands for "no reading" in the delivered files.
TEMPERATURE_SENTINEL = -99.0

# Hours 08:00 to 16:00 inclusive are daytime ("D"); every other hour is night ("N").
DAY_FIRST_HOUR = 8
DAY_LAST_HOUR = 16

_D38 = T.DecimalType(38, 0)
# 2**64 written as 1844674407 * 10**10 + 3709551616, so a 128-bit value split into two
# 64-bit halves can be printed in base 10 with 38-digit decimal arithmetic.
_TWO64_HIGH = 1844674407
_TWO64_LOW = 3709551616
_TEN10 = 10**10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_reading(c: Column | str, sentinel: float = TEMPERATURE_SENTINEL) -> Column:
    """A reading with the sentinel and NaN turned into SQL NULL."""
    c = _col(c)
    return F.nullif(F.nanvl(c, F.lit(None).cast("double")), F.lit(sentinel))


def strip_code_suffix(name: Column | str, code: Column | str) -> Column:
    """Drop the last ``len(str(code)) + 3`` characters of a site name, as in
    ``BALTASOUND (3002)`` -> ``BALTASOUND``; whatever those characters are. A name that is
    not longer than that becomes the empty string. Lengths count Unicode code points."""
    name, code = _col(name), _col(code)
    keep = F.char_length(name) - F.char_length(code.cast("string")) - F.lit(3)
    return F.left(name, F.greatest(keep, F.lit(0)))


def hour_label(hour: Column | str) -> Column:
    """Hour 8 as the label ``08:00``."""
    # Formatting takes long on every row, so the labels of a day are looked up.
    hour = _col(hour)
    labels = F.array(*[F.lit(f"{h:02d}:00") for h in range(24)])
    return F.when(hour.between(0, 23), F.get(labels, hour)).otherwise(F.format_string("%02d:00", hour))


def strict_hour_label(hour: Column | str, context: Column | None = None) -> Column:
    """``HH:00`` label that fails the query on an hour outside 0-23 or null.

    ``context`` is text naming the row, included in the error message."""
    hour = _col(hour)
    message = F.concat(
        F.lit("hour outside 0-23 or null: "),
        F.coalesce(hour.cast("string"), F.lit("null")),
        F.lit(" at "),
        F.coalesce(context, F.lit("?")) if context is not None else F.lit("?"),
    )
    return F.when(hour.between(0, 23), hour_label(hour)).otherwise(F.raise_error(message))


def day_night(hour: Column | str) -> Column:
    """``D`` for hours 8 to 16 inclusive, else ``N``."""
    return F.when(_col(hour).between(DAY_FIRST_HOUR, DAY_LAST_HOUR), F.lit("D")).otherwise(
        F.lit("N")
    )


def observation_date(c: Column | str) -> Column:
    """``yyyy-MM-ddT00:00:00`` text as a date."""
    text = F.substring(_col(c), 1, 10)
    # Parsing by a pattern takes several times as long as a cast, which reads other forms too.
    plain = F.when(text.rlike("^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    return F.coalesce(plain, F.to_date(text, "yyyy-MM-dd"))


def event_time(date_text: Column | str, hour: Column | str) -> Column:
    """The reading's timestamp (no time zone): its date at its hour."""
    day = F.to_timestamp_ntz(F.substring(_col(date_text), 1, 10), F.lit("yyyy-MM-dd"))
    return day + F.make_dt_interval(hours=_col(hour))


def date_month(c: Column | str) -> Column:
    """``yyyy-MM`` of a date written as text (its first seven characters)."""
    return F.substring(_col(c), 1, 7)


def batch_month(dt: Column | str) -> Column:
    """Batch id ``20160201`` as its month ``2016-02``."""
    dt = _col(dt)
    return F.concat(F.substring(dt, 1, 4), F.lit("-"), F.substring(dt, 5, 2))


def natural_key(*cols: Column | str, sep: str = "") -> Column:
    """Key text of the given columns. With no separator, as by default, ``('AB', 'C')`` and
    ``('A', 'BC')`` give the same text. Null when any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def surrogate_key(text: Column | str) -> Column:
    """MD5 digest of the UTF-8 text, read as an unsigned big-endian 128-bit integer and
    written in base 10 without leading zeros. Null for null text.

    The digest's two 64-bit halves are converted separately and combined with 38-digit
    decimal arithmetic, since a 128-bit value does not fit Spark's widest decimal."""
    digest = F.md5(_col(text))
    hi = F.conv(F.substring(digest, 1, 16), 16, 10).cast(_D38)
    lo = F.conv(F.substring(digest, 17, 16), 16, 10).cast(_D38)
    mixed = (hi * F.lit(_TWO64_LOW).cast(_D38) + lo).cast(_D38)
    low = (mixed % F.lit(_TEN10).cast(_D38)).cast(_D38)
    carry = ((mixed - low) / F.lit(_TEN10).cast(_D38)).cast(_D38)
    high = (hi * F.lit(_TWO64_HIGH).cast(_D38) + carry).cast(_D38)
    return F.when(
        high == 0, low.cast("string")
    ).otherwise(F.concat(high.cast("string"), F.lpad(low.cast("string"), 10, "0")))


def map_to_json(m: Column | str) -> Column:
    """A string-keyed map as JSON text with its keys in ascending order."""
    m = _col(m)
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def plain_name(name: Column | str) -> Column:
    """A name in upper case without white space around it, so that spellings compare equal."""
    name = F.col(name) if isinstance(name, str) else name
    return F.upper(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
