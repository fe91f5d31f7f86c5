"""String column functions: trimming, CSV field splitting and value parsing.

Every function here returns a Column built from Spark built-ins, so it runs
inside the JVM (mostly in whole-stage codegen) and never leaves for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that surrounds a value and is removed by trimming: the
# characters for which Python's str.isspace() is true (ASCII controls TAB, LF,
# VT, FF, CR and the four separators 0x1C-0x1F, the space, NEL, the no-break
# space, the Ogham space mark, the spaces U+2000-U+200A, the line and paragraph
# separators, the narrow no-break space, the medium mathematical space and the
# ideographic space).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# One CSV field after its separating comma, in three groups: a quoted
# field's inside (doubled quotes kept) and any text after its closing quote,
# or a plain run of non-comma characters. A field that is absent from a
# match yields '' in its unused groups. The repeated group is possessive: it
# never steps back, so a field of any length needs no stack.
_CSV_FIELD = ',(?:"((?:[^"]|"")*+)"?([^,]*)|([^,]*))'

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. Rejects nan, inf, 1_000, 5d, 12,500, $5.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A readable event time: date, 'T' or one space, HH:mm, optional :ss with up to
# six fraction digits, then an optional 'Z' or +HH:MM / -HH:MM zone.
DATETIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def has_no_space(line: Column) -> Column:
    """Whether a line holds visible ASCII characters only: none of its fields has
    white space to trim, which one look at the line tells."""
    return line.rlike(r"^[!-~]*\z")


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` only removes ASCII spaces, so tabs, U+00A0 and U+3000
    would survive it. The replacement runs only when the first or last
    character is white space, which most values are not.
    """
    ends = F.concat(F.substring(col, 1, 1), F.substring(col, -1, 1))
    return F.when(ends.rlike(WHITESPACE_CLASS), F.regexp_replace(col, _TRIM_PATTERN, "")).otherwise(col)


def blank_to_empty(col: Column) -> Column:
    """Trimmed value with NULL read as the empty string."""
    return F.coalesce(trim_unicode(col), F.lit(""))


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of texts.

    Lines without a quote are only ``split`` on commas. Quoted lines are matched
    field by field with one pattern of three groups: a quoted field loses its
    enclosing quotes and a doubled quote becomes one. An empty line yields one empty
    field.
    """
    padded = F.concat(F.lit(","), line)
    inner, tail, bare = [F.regexp_extract_all(padded, F.lit(_CSV_FIELD), F.lit(group)) for group in (1, 2, 3)]
    matched = F.arrays_zip(inner.alias("inner"), tail.alias("tail"), bare.alias("bare"))
    unquoted = F.transform(matched, lambda f: F.concat(F.replace(f["inner"], F.lit('""'), F.lit('"')), f["tail"], f["bare"]))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ",", -1))


def parse_decimal(text: Column, precision: int = 18, scale: int = 4) -> Column:
    """Parse a trimmed plain decimal number, rounding half up to ``scale``.

    Anything that is not a plain number, or that overflows the type, is NULL.
    """
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(f"decimal({precision},{scale})"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(ntz: Column) -> Column:
    """Zoneless wall-clock value read as UTC, as a TIMESTAMP instant.

    Works through epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def instant_to_ntz(ts: Column) -> Column:
    """TIMESTAMP instant as its zoneless UTC wall-clock value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


UTC_ZONES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu")


def session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_ZONES


def instants_to_ntz(col: Column) -> Column:
    """An array of TIMESTAMP instants as zoneless UTC wall-clock values.

    In a UTC session this is a plain cast, kept in generated code; in any
    other session each element goes through epoch microseconds.
    """
    if session_is_utc():
        return col.cast("array<timestamp_ntz>")
    return F.transform(col, instant_to_ntz)


def instant_to_ntz_fast(ts: Column) -> Column:
    """``instant_to_ntz`` as a plain cast when the session zone is UTC."""
    return ts.cast("timestamp_ntz") if session_is_utc() else instant_to_ntz(ts)


def _parse_wallclock(text: Column, data_type: str) -> Column:
    cut = F.regexp_extract(text, r"^(.{16}[^Z+-]*)", 1)
    without_zone = F.when(F.endswith(text, F.lit("Z")), F.substring_index(text, "Z", 1)).otherwise(cut)
    return F.when(text.rlike(DATETIME_TEXT), without_zone.try_cast(data_type))


def parse_wallclock_ntz(text: Column) -> Column:
    """Read a written date-time as its wall-clock value, ignoring any zone.

    NULL unless the text is a readable, real calendar time (see
    ``DATETIME_TEXT``); ``2026-02-30`` and hour 24 are not.
    """
    return _parse_wallclock(text, "timestamp_ntz")


def parse_wallclock_utc(text: Column) -> Column:
    """Read a written date-time as UTC: the wall-clock time taken as UTC.

    An offset is ignored, not converted: ``10:00:00-03:00`` gives 10:00 UTC. A UTC
    session reads the text as an instant at once.
    """
    return _parse_wallclock(text, "timestamp") if session_is_utc() else ntz_to_instant(parse_wallclock_ntz(text))


def file_day(file_name: Column) -> Column:
    """Delivery day: the YYYYMMDD date in a delivered file's name."""
    digits = F.regexp_extract(file_name, r"([0-9]{8})\.[A-Za-z]+$", 1)
    return F.try_to_date(digits, "yyyyMMdd")
