"""Column expressions for edge text and link files.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters U+0000 through U+0020 (control characters and the space)
# at the start or the end of a string. U+00A0 and other Unicode spaces are kept.
EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Any character above U+0020: a line holding one is not blank.
VISIBLE = r"[^\x00-\x20]"

# Line ends inside a link file: CRLF, LF or a lone CR.
LINE_END = r"\r\n|\r|\n"

# Padding appended to an edge line before the lenient split, so that every
# line has at least two tokens; a one-token line links to the node "a".
LENIENT_PAD = " a b"


def strip_controls(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends (plain trim keeps tabs)."""
    return F.regexp_replace(c, EDGE_CONTROLS, "")


def is_blank(c: Column) -> Column:
    """True when the string holds nothing but characters up to U+0020."""
    return ~c.rlike(VISIBLE)


def split_lines(c: Column) -> Column:
    """Split text into lines at CRLF, LF or CR, keeping empty lines."""
    return F.split(c, LINE_END, -1)


def first_piece(c: Column) -> Column:
    """Text before the first single space (the whole string if none)."""
    return F.substring_index(c, " ", 1)


def second_piece(c: Column) -> Column:
    """Text between the first and second single space.

    Only meaningful when the string holds at least one space; callers check that.
    """
    return F.substring_index(F.substring_index(c, " ", 2), " ", -1)


def lenient_edge(value: Column) -> tuple[Column, Column]:
    """Source and target of an edge line, parsed leniently.

    The line is padded with ``" a b"`` and split at every single space; the first
    two pieces are the endpoints. Nothing is trimmed, tabs do not separate, and
    extra tokens are ignored, so every line yields exactly one edge.
    """
    padded = F.concat(value, F.lit(LENIENT_PAD))
    return first_piece(padded), second_piece(padded)


def strict_edge(value: Column) -> tuple[Column, Column, Column]:
    """Source, target and a validity flag for strict parsing.

    The line is split at single spaces without padding. It is valid only when the
    first two pieces exist and are both non-empty.
    """
    src = first_piece(value)
    dst = second_piece(value)
    ok = (F.instr(value, " ") > 0) & (src != "") & (dst != "")
    return src, dst, ok
