"""Rank text: printing ranks as Java prints a double and reading them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction, optional
# exponent with optional sign. 'NaN' and 'Infinity' do not match.
RANK_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def java_double_text(c: Column) -> Column:
    """A double as text in Java's form: ``1.0``, ``0.15000000000000002``, ``1.0E-4``."""
    return c.cast("double").cast("string")


def rank_line_parts(value: Column) -> tuple[Column, Column, Column]:
    """Node, rank and validity of a ``node rank`` line.

    The node is the text before the last space (possibly empty or holding
    spaces), the rank the text after it. A line is valid when it holds a space
    and the rank text is a finite decimal number whose double value is finite.
    """
    rank_text = F.substring_index(value, " ", -1)
    node = F.substring(value, F.lit(1), F.length(value) - F.length(rank_text) - F.lit(1))
    rank = rank_text.try_cast("double")
    ok = (
        (F.instr(value, " ") > 0)
        & rank_text.rlike(RANK_NUMBER)
        & rank.isNotNull()
        & ~F.isnan(rank)
        & (F.abs(rank) != F.lit(float("inf")))
    )
    return node, rank, ok
