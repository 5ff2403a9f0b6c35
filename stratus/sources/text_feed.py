"""Parsing raw CSV lines of text deliveries into typed observation rows.

Each line is checked against the declared 15-column schema with built-in string and
regular-expression functions, so parsing runs inside Spark's generated code and is
spread over the lines' partitions. Invalid lines are set aside with one reason code:

* ``field_count``: not exactly 15 fields, or a double quote that is not closed;
* ``bad_hour``: the hour is empty, not an integer, or outside 0-23;
* ``bad_value``: another field does not fit its column (an empty site code or date
  included).

Line 1 of each delivery, empty lines and repeated header lines are skipped outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_FIELDS, OBSERVATION_HEADER

# One CSV field: a double-quoted field (two double quotes inside stand for one) or an
# unquoted field, in which double quotes after the first character come in pairs and are
# kept. Possessive quantifiers keep the matcher linear (and its stack shallow) on very long
# fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^,"]++(?:"[^",]*+"|[^,"]++)*+)?+)'
_WELL_FORMED_15 = "^" + _FIELD + "(?:," + _FIELD + "){14}$"
_FIELD_THEN_COMMA = "(" + _FIELD + "),"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00$"
# Tokens read as a missing value in a double column.
_MISSING_DOUBLE_TOKENS = ["NA", "NaN"]

_BOM = "\ufeff"

REASONS = ("field_count", "bad_hour", "bad_value")


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^" + _BOM, "")


def _value(text: Column, dtype: T.DataType) -> Column:
    """A field's typed value: null when empty or when it does not fit the type."""
    if isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(_INTEGER), text.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    else:
        value = F.when(text != F.lit(""), text)
    return value


def _values(texts: str, dtype: T.DataType) -> Column:
    """The typed values of an array of fields."""
    return F.transform(texts, lambda text: _value(text, dtype))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse ``delivery_id, line_no, line`` rows.

    Returns every line that is not skipped, with ``delivery_id``, ``line_no``, the stored
    ``line``, ``reason`` (null for a valid line), ``valid`` and the 15 typed observation
    columns (meaningful for valid lines only; use ``valid_rows`` and ``rejected_lines``).

    Each step is one projection over the previous one's columns, so every field is split,
    unquoted and typed exactly once per line."""
    text = clean_line(F.col("line"))
    staged = lines.select("delivery_id", "line_no", "line", text.alias("__text")).where(
        (F.col("line_no") != 1)
        & (F.col("__text") != F.lit(""))
        & (F.col("__text") != F.lit(OBSERVATION_HEADER))
    )
    shaped = F.col("__text").rlike(_WELL_FORMED_15)
    raw_fields = F.regexp_extract_all(
        F.concat(F.col("__text"), F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1
    )

    # Lines without a double quote (nearly all) are split on commas directly; only
    # quoted lines go through the field pattern.
    fields = F.when(
        F.col("__text").contains('"'), raw_fields
    ).otherwise(F.split(F.col("__text"), ",", -1))
    split = staged.select(
        "delivery_id", "line_no", "line", shaped.alias("__shaped"), fields.alias("__raw"),
        F.col("__text").contains('"').alias("__text_quoted"),
    )

    def unquote(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.char_length(f) - F.lit(2))
        return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)

    unquoted = F.when(F.col("__text_quoted"), F.transform("__raw", unquote)).otherwise(F.col("__raw"))
    split = split.select(
        "delivery_id", "line_no", "line", "__shaped", F.when(F.col("__shaped"), unquoted).alias("__fields")
    )

    # The fields of one type are typed together, by one expression over their array. With one
    # for each field, the generated code would be too long for the JVM to compile.
    numbers = {"__ints": T.IntegerType(), "__doubles": T.DoubleType()}
    places = {
        array: [i for i, (_, dtype) in enumerate(OBSERVATION_FIELDS) if dtype == number]
        for array, number in numbers.items()
    }
    texts = {array: F.array(*[F.get("__fields", F.lit(i)) for i in at]) for array, at in places.items()}
    split = split.select("*", *[text.alias(f"{array}_text") for array, text in texts.items()])
    typed = split.select("*", *[_values(f"{array}_text", number).alias(array) for array, number in numbers.items()])

    def field(name: str) -> Column:
        i = OBSERVATION_COLUMNS.index(name)
        for array, at in places.items():
            if i in at:
                return F.get(array, F.lit(at.index(i)))
        return _value(F.get("__fields", F.lit(i)), T.StringType())

    # A number that is given but does not fit its column has become null.
    def all_fit(array: str, missing: list[str]) -> Column:
        given = F.filter(f"{array}_text", lambda t: ~t.isin("", *missing))
        return F.size(given) == F.size(F.filter(array, lambda v: v.isNotNull()))

    date = F.get("__fields", F.lit(OBSERVATION_COLUMNS.index("ObservationDate")))
    real_date = F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd").isNotNull()
    hour_ok = F.coalesce(field("ObservationTime").between(0, 23), F.lit(False))
    other_ok = (
        field("ForecastSiteCode").isNotNull()
        & date.rlike(_DATE_TEXT)
        & real_date
        & all_fit("__ints", [])
        & all_fit("__doubles", _MISSING_DOUBLE_TOKENS)
    )
    checked = typed.select(
        "delivery_id", "line_no", "line", "__shaped",
        hour_ok.alias("__hour_ok"),
        F.coalesce(other_ok, F.lit(False)).alias("__other_ok"),
        *[field(name).alias(name) for name in OBSERVATION_COLUMNS],
    )
    reason = (
        F.when(~F.col("__shaped"), F.lit("field_count"))
        .when(~F.col("__hour_ok"), F.lit("bad_hour"))
        .when(~F.col("__other_ok"), F.lit("bad_value"))
    )
    valid = F.col("__shaped") & F.col("__hour_ok") & F.col("__other_ok")
    # Unpacked from an array of one: the planner moves no filter below that, which would repeat
    # the parsing of all fields in the filter's condition.
    columns = ["delivery_id", "line_no", "line", reason.alias("reason"), valid.alias("valid")]
    return checked.select(F.inline(F.array(F.struct(*columns, *OBSERVATION_COLUMNS))))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: ``delivery_id, line_no`` and the 15 columns."""
    return parsed.where(F.col("valid")).select("delivery_id", "line_no", *OBSERVATION_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines: ``delivery_id, line_no, line, reason``."""
    return parsed.where(~F.col("valid")).select("delivery_id", "line_no", "line", "reason")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``parse_lines`` materialised in the session's checkpoint folder, for jobs that read the
    parsed lines more than once."""
    from stratus.session import checkpoint_root

    checkpoint_root(lines.sparkSession)
    return parse_lines(lines).checkpoint(eager=True)


def ingest_text_deliveries(spark, root: str) -> DataFrame:
    """Typed rows of every valid data line of the text deliveries."""
    from stratus.sources.tables import delivery_lines

    return valid_rows(parse_lines(delivery_lines(spark, root)))


def quarantine_rejected_lines(spark, root: str) -> DataFrame:
    """Every text line that cannot be loaded, with its reason code."""
    from stratus.sources.tables import delivery_lines

    return rejected_lines(parse_lines(delivery_lines(spark, root)))
