r"""Chat formatting with typed content parts.

A conversation becomes one training text.  Each turn is written as::

    <turn role>
    text</turn>

A turn's content is a list of typed parts.  A visitor, one function per part
type, turns each part into text: text parts are escaped, the others leave a
numbered placeholder such as ``<image 2>`` and an attachment record with their
reference and the number of tokens the placeholder expands to.

Control strings all start with ``<``.  Inside texts ``&``, ``<`` and ``>`` are
written as ``&amp;``, ``&lt;`` and ``&gt;``, so no text can open or close a
turn, and :func:`unescape` gives back exactly what was there.

Null texts and roles are empty; parts of an unknown type or with no type count
as text.  Turns are ordered by number (nulls first), then role, then content,
so repeated turn numbers have a fixed order and every row appears.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<type:string,text:string,ref:string,units:bigint>"
#: Tokens per unit of an attachment: an image tile, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """One text part, as a content list."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units")))


def _visit(part: Column, other: Callable[[Column], Column], attachment: Callable[[str, int], Column]) -> Column:
    """Apply the function of the part's type: ``attachment(type, tokens per unit)``, or ``other`` for text."""
    seen = None
    for kind, tokens in TOKENS_PER_UNIT.items():
        result = attachment(kind, tokens)
        seen = F.when(part.type == kind, result) if seen is None else seen.when(part.type == kind, result)
    return seen.otherwise(other(part))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", content_col: str = "content"
) -> DataFrame:
    """One row per conversation: ``conv_id, segments, attachments, expanded_tokens``.

    ``segments`` lists (text, loss) in order: together they are the training
    text, and ``loss`` marks what the assistant said.  ``attachments`` lists (turn, part, type,
    ref, tokens) in the order of their placeholders.
    """
    parts = F.coalesce(F.col(content_col), F.array().cast(f"array<{PART_TYPE}>"))
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), parts.alias("parts")).alias("said"),
    )

    def written(parts: Column) -> Column:
        return F.array_join(
            F.transform(
                parts,
                lambda p, i: _visit(
                    p, lambda q: escape(F.coalesce(q.text, F.lit(""))), lambda kind, _: F.concat(F.lit(f"<{kind} "), (i + 1).cast("string"), F.lit(">"))
                ),
            ),
            "",
        )

    def attached(said: Column) -> Column:
        seen = F.transform(
            said.parts,
            lambda p, i: F.struct(
                said.turn.alias("turn"),
                (i + 1).alias("part"),
                p.type.alias("type"),
                p.ref.alias("ref"),
                _visit(p, lambda _: F.lit(None).cast("bigint"), lambda _, n: F.coalesce(p.units, F.lit(1)) * n).alias("tokens"),
            ),
        )
        return F.filter(seen, lambda a: a.tokens.isNotNull())

    def marked(said: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit("<turn "), escape(said.role), F.lit(">\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(written(said.parts).alias("text"), (said.role == "assistant").alias("loss")),
            F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")),
        )

    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return talks.select(
        "conv_id",
        F.flatten(F.transform("said", marked)).alias("segments"),
        F.flatten(F.transform("said", attached)).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a.tokens))


def formatted(segments: Column) -> Column:
    """The training text: all segments in order."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """Parse a formatted text back into its turns, an array of (role, text)."""
    turn = F.lit(r"(?s)<turn ([^>]*)>\n(.*?)</turn>\n")
    return F.zip_with(
        F.regexp_extract_all(text, turn, F.lit(1)),
        F.regexp_extract_all(text, turn, F.lit(2)),
        lambda role, said: F.struct(unescape(role).alias("role"), unescape(said).alias("text")),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and read the results back.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    talks = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content")))
    back = talks.select("conv_id", formatted(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss")).select(
        "conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
