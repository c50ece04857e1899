"""Chat turns with typed content parts rendered as marked training text.

A turn's content is an ordered array of parts, each a struct of ``kind``
(``text``, ``image``, ``audio`` or ``document``), ``text``, ``ref`` (where an
attachment lies) and ``units`` (image tiles, audio seconds, document pages).
Text is kept, every attachment becomes a placeholder that a model later expands
to a known number of tokens. Everything is Spark expressions.

The template is ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line end
per turn. Control strings inside roles and texts are escaped by a backslash
after ``<`` and restored when the text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}

PART_TYPE = "array<struct<kind:string,text:string,ref:string,units:bigint>>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: each ``<`` run before a bar gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """Plain text as a one-part content array; null text is an empty text part."""
    part = F.struct(
        F.lit("text").alias("kind"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(0).cast("bigint").alias("units"),
    )
    return F.array(part).cast(PART_TYPE)


def _visit(part: Column) -> Column:
    """One part as its rendered string and, for an attachment, its reference and token count."""
    rendered = escape(F.coalesce(part["text"], F.lit("")))
    tokens = F.lit(0).cast("bigint")
    for kind, per_unit in TOKENS_PER_UNIT.items():
        is_kind = part["kind"] == kind
        rendered = F.when(is_kind, F.lit(f"<|{kind}|>")).otherwise(rendered)
        units = F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))
        tokens = F.when(is_kind, units * per_unit).otherwise(tokens)
    return F.struct(
        rendered.alias("rendered"), part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("n_tokens")
    )


def format_conversations(turns: DataFrame, train_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, parts``).

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``: the
    formatted text is their texts joined, the loss mask covers those with
    ``loss``), ``attachments`` (``turn``, ``kind``, ``ref``, ``n_tokens`` in
    order) and ``n_attachment_tokens``.

    Turns are ordered by ``turn``; ties and repeated rows follow in order of
    role and content and are all kept. Null roles, contents and texts are
    empty; a null ``conv_id`` is one conversation; adjacent parts are joined by
    a line end; a part of an unknown kind counts as text. Other columns are
    ignored. A table without rows gives none.
    """
    visited = F.transform(F.coalesce(F.col("parts"), F.array().cast(PART_TYPE)), _visit)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), visited.alias("parts"))
    ordered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns")
    )

    def segments(turn: Column) -> Column:
        body = F.array_join(turn["parts"]["rendered"], "\n")
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(body.alias("text"), turn["role"].isin(*train_roles).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    def references(turn: Column) -> Column:
        return F.transform(
            F.filter(turn["parts"], lambda p: p["n_tokens"] > 0),
            lambda p: F.struct(turn["turn"].alias("turn"), p["kind"], p["ref"], p["n_tokens"]),
        )

    attachments = F.flatten(F.transform("turns", references))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["n_tokens"]).alias("n_attachment_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Formatted text read back as an array of ``role`` and ``text``; placeholders stay in the text."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, read back from it.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` the text under the loss mask.
    """
    read = formatted.select(
        "conv_id",
        formatted_text(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments")).alias("loss"),
    )
    read = read.select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
