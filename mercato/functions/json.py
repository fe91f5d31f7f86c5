"""JSON column functions: packing nested columns into text and reading the
landing table's text fields back into typed columns, all with built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import instant_to_ntz, parse_wallclock_ntz, trim_unicode

# Text layout of timestamps written into JSON: ISO 8601 in UTC to the
# microsecond, with the zone spelled out.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# A Python-style datetime call, with an optional tzinfo argument that may
# itself hold (nested) calls: datetime.datetime(2026, 6, 20, 10, 0, tzinfo=<UTC>).
# The repeated groups are possessive, so cut-off text of any length is safe.
_DATETIME_CALL = (
    r"datetime\.datetime\(\s*([0-9]+(?:\s*,\s*[0-9]+)*)\s*"
    r"(?:,\s*tzinfo\s*=\s*(?:[^()]|\((?:[^()]|\([^()]*+\))*+\))*+)?\)"
)
# Entries of a Python-style list separated by a newline (or a comma).
_ENTRY_GAP = r"\}\s*,?\s*\{"


def nested_to_json(col: Column) -> Column:
    """Serialize a struct or array as JSON text; NULL stays NULL, NULL
    fields are written as JSON null, timestamps as UTC ISO text."""
    return F.to_json(col, JSON_WRITE_OPTIONS)


def history_to_json(status: Column, date: Column) -> Column:
    """Pair parallel status and date arrays place by place as a JSON array
    of ``{status, date}`` objects."""
    return nested_to_json(F.arrays_zip(status.alias("status"), date.alias("date")))


def parse_json(text: Column) -> Column:
    """Text parsed once into a VARIANT, for ``json_field`` to read from.

    The value is wrapped in an array with an end mark behind it, since the parser
    takes text that goes on after its first value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "end"]')))


def json_field(value: Column, path: str, data_type: str) -> Column:
    """The field at ``path`` ('' for all) of text read by ``parse_json``; NULL if
    it is missing or of another type, or if the text was not one value and
    nothing more."""
    whole = F.try_variant_get(value, "$[1]", "string") == "end"
    return F.when(whole, F.try_variant_get(value, f"$[0]{path}", data_type))


def unwrap_json_string(text: Column) -> Column:
    """Text that is one JSON string literal, decoded; other text unchanged."""
    t = trim_unicode(text)
    return F.when(t.startswith('"'), json_field(parse_json(t), "", "string")).otherwise(t)


def repr_history_to_json(text: Column) -> Column:
    """Rewrite a Python-style history list as JSON: datetime calls become
    arrays of their numeric arguments, single quotes become double quotes
    and newline-separated entries get commas."""
    calls = F.regexp_replace(text, _DATETIME_CALL, "[$1]")
    quoted = F.replace(calls, F.lit("'"), F.lit('"'))
    return F.regexp_replace(quoted, _ENTRY_GAP, "}, {")


def _datetime_parts(parts: Column) -> Column:
    """``[Y, M, D, h, m(, s(, us))]`` as a zoneless timestamp; NULL when
    the parts do not name a real calendar time."""
    n = F.size(parts)
    seconds = F.coalesce(F.get(parts, 5), F.lit(0)).cast("decimal(16,6)") + F.coalesce(
        F.get(parts, 6), F.lit(0)
    ).cast("decimal(16,6)") / F.lit(1_000_000)
    ts = F.try_make_timestamp_ntz(
        F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.get(parts, 3), F.get(parts, 4), seconds
    )
    valid = (n >= 5) & (n <= 7) & (F.coalesce(F.get(parts, 6), F.lit(0)) < 1_000_000)
    return F.when(valid, ts)


def is_repr_history(body: Column) -> Column:
    """Whether a history text is a Python-style list and not JSON."""
    return body.contains("datetime.datetime(") | body.startswith("[{'")


def parse_history(body: Column) -> Column:
    """An unwrapped history text parsed once, a Python-style list as its JSON
    form; NULL for anything but a list."""
    written = F.when(is_repr_history(body), repr_history_to_json(body)).otherwise(body)
    return parse_json(F.when(body.startswith("["), written))


def history_of(value: Column, is_repr: Column) -> Column:
    """The events of a history read by ``parse_history``; NULL unless every one
    has a status and a readable date."""
    events = json_field(value, "", "array<struct<status:string,date:variant>>")

    def date(event: Column) -> Column:
        written = parse_wallclock_ntz(trim_unicode(F.try_variant_get(event["date"], "$", "string")))
        return F.when(is_repr, _datetime_parts(F.try_variant_get(event["date"], "$", "array<int>"))).otherwise(written)

    typed = F.transform(events, lambda e: F.struct(e["status"].alias("status"), date(e).alias("date")))
    # The outer array of one element keeps the events from being read again for the test.
    return F.transform(
        F.array(typed), lambda h: F.when(~F.exists(h, lambda e: e["status"].isNull() | e["date"].isNull()), h)
    )[0]


def parse_history_text(text: Column) -> Column:
    """Read a history text into ``array<struct<status, date: timestamp_ntz>>``.

    Accepts a JSON array of ``{status, date}`` objects with text dates
    (offset ignored), a Python-style list of datetime calls, or such a list
    wrapped as one JSON string. NULL for NULL text or text that cannot be
    read completely; ``[]`` gives an empty array.
    """
    body = unwrap_json_string(text)
    return history_of(parse_history(body), is_repr_history(body))


def financials_of(value: Column) -> Column:
    """``{raw_amount decimal(18,4), currency}`` of parsed financials; NULL fields
    when unreadable. Amounts round half up to 4 places."""
    amount = trim_unicode(json_field(value, ".raw_amount", "string")).try_cast("decimal(18,4)")
    return F.struct(amount.alias("raw_amount"), json_field(value, ".currency", "string").alias("currency"))


def read_financials(text: Column) -> Column:
    """``financials_of`` a text."""
    return financials_of(parse_json(text))


def metadata_of(value: Column) -> Column:
    """``{processed_at timestamp_ntz, batch_id}`` of parsed metadata; the written
    wall-clock time with its offset ignored."""
    return F.struct(
        parse_wallclock_ntz(trim_unicode(json_field(value, ".processed_at", "string"))).alias("processed_at"),
        json_field(value, ".batch_id", "string").alias("batch_id"),
    )


def timestamps_to_ntz(col: Column) -> Column:
    return F.transform(col, instant_to_ntz)
