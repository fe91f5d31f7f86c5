r"""Conversations as training text that reads back exactly.

A turn is written as

    ### role
    text</turn>

and each text's place in the result is kept in bytes, as the loss mask of
assistant turns. A deterministic parser reads the result back: a turn begins at
every `###`, its first line is the role, and its text ends at `</turn>`; then escapes
are undone. Each turn is first written as it is, read back by this parser and
compared with its source. If it comes back otherwise, it is written with escapes:
`\` becomes `\b`, `###` becomes `\h`, `</turn>` becomes `\t`, and a line break in a
role `\n`. Escaped text holds no control string, so a second try always succeeds, and
most texts stay as they are. No control string can arise across two turns, so a
conversation reads back exactly when each of its turns does.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK, END = "###", "</turn>"
ESCAPES = (("\\", "\\b"), (MARK, "\\h"), (END, "\\t"), ("\n", "\\n"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column, breaks: bool = False) -> Column:
    """Text without control strings; `breaks` also escapes line breaks."""
    for old, new in ESCAPES if breaks else ESCAPES[:3]:
        text = _replace(text, old, new)
    return text


def unescape(text: Column, breaks: bool = False) -> Column:
    """Undo `escape`; the backslash comes last, so none is read twice."""
    for old, new in reversed(ESCAPES if breaks else ESCAPES[:3]):
        text = _replace(text, new, old)
    return text


def _written(role: Column, text: Column) -> Column:
    """A turn with its marks, from role and text as they are to be written."""
    return F.concat(F.lit(MARK + " "), role, F.lit("\n"), text, F.lit(END))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    `turns` has conv_id, turn, role and text; rows go by turn, ties by role and
    text, nulls first, and repeated rows are repeated turns. Null roles and
    texts count as empty. `loss_spans` lists [start, length] in UTF-8 bytes of
    `formatted` for every text of `trained_role`, as written there. Rows with a
    null conv_id form a conversation of their own. Other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sources = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    comes_back = parse_conversation(_written(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    body = F.when(F.col("comes_back"), F.col("text")).otherwise(escape(F.col("text")))
    name = F.when(F.col("comes_back"), F.col("role")).otherwise(escape(F.col("role"), breaks=True))
    written = sources.withColumn("comes_back", comes_back).select(
        "conv_id", "turn", "role", "text", F.octet_length(body).alias("body_size"), _written(name, body).alias("piece")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.octet_length("piece")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
    placed = written.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        "piece",
        F.when(F.col("role") == trained_role, F.array(end - F.col("body_size"), F.col("body_size").cast("long"))).alias("span"),
    )
    rows = F.array_sort(F.collect_list(F.struct("place", "piece", "span")))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id",
        F.array_join("rows.piece", "").alias("formatted"),
        F.filter("rows.span", lambda span: span.isNotNull()).alias("loss_spans"),
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, MARK, -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = piece.substr(F.length(role) + 2, F.length(piece))
        return F.struct(
            unescape(F.substring_index(role.substr(F.lit(2), F.length(role)), END, 1), breaks=True).alias("role"),
            unescape(F.substring_index(rest, END, 1)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    whole = F.array(formatted.cast("binary"))

    def under(data: Column) -> Column:
        return F.transform(spans, lambda s: unescape(F.decode(F.substring(data, s[0] + 1, s[1]), "UTF-8")))

    return F.array_join(F.flatten(F.transform(whole, under)), "")
