"""Robots files (RFC 9309) as Spark column expressions.

The most specific rule that matches a URL decides, so a file's rules become one
regular expression that tries them from the longest to the shortest. It runs
over a path followed by ``VERDICTS``, and ends in ``a`` or ``ad`` there: whether
the first rule that matches allows or disallows the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERDICTS = "\nad"

#: Percent escapes of letters, digits and ``-._~``, which mean the same as the characters.
PLAIN_ESCAPE = r"\A%(?:3[0-9]|[46][1-9A-Fa-f]|[57][0-9Aa]|2[DEde]|5[Ff]|7[Ee])\z"

PIECE = r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]+|%|[\x00-\x24\x26-\x7F]+"


def _same_escapes(text: Column) -> Column:
    """Text with escapes only where they are needed, so that spellings of one path are equal."""

    def spelled(piece: Column) -> Column:
        character = F.char(F.conv(F.substring(piece, 2, 2), 16, 10).cast("int"))
        return (
            F.when(piece.rlike(PLAIN_ESCAPE), character)
            .when(piece.startswith("%"), F.upper(piece))
            .when(piece.rlike(r"\A[^\x00-\x7F]"), F.url_encode(piece))
            .otherwise(piece)
        )

    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), spelled)
    whole = F.when(text.rlike(r"[%\x{80}-\x{10FFFF}]"), F.array_join(pieces, "")).otherwise(text)
    before_query = F.substring_index(whole, "?", 1)
    query = F.substr(whole, F.length(before_query) + 1)
    # Colons and slashes separate nothing in a query.
    return F.concat(before_query, F.replace(F.replace(query, F.lit("%3A"), F.lit(":")), F.lit("%2F"), F.lit("/")))


def rule_pattern(path: Column, allows: Column) -> Column:
    """The regular expression of one rule: ``*`` stands for any characters, a last ``$`` for the end of the path."""
    ends = path.endswith("$")
    body = F.replace(_same_escapes(F.regexp_replace(path, r"\$\z", "")), F.lit("$"), F.lit("%24"))
    # No line holds a line feed, so one can mark the places of wildcards.
    literal = F.regexp_replace(F.replace(body, F.lit("*"), F.lit("\n")), r"([^A-Za-z0-9\n])", r"\\$1")
    # A part between wildcards may take the first place where it fits; only the last may have to move on.
    inner = F.regexp_replace(literal, r"\n+([^\n]+)(?=\n)", r"(?>[^\\n]*?$1)")
    whole = F.regexp_replace(inner, r"\n+", r"[^\\n]*")
    return F.concat(whole, F.when(ends, "").otherwise(r"[^\n]*"), F.when(allows, r"\na").otherwise(r"\nad"))


def disallows(patterns: Column, path: Column) -> Column:
    """Whether rules, joined by ``|`` with the most specific first, disallow a path with its query."""
    subject = F.replace(F.replace(_same_escapes(path), F.lit("*"), F.lit("%2A")), F.lit("$"), F.lit("%24"))
    decided = F.regexp_substr(F.concat(subject, F.lit(VERDICTS)), F.concat(F.lit(r"\A(?:"), patterns, F.lit(")")))
    return F.coalesce(decided.endswith(VERDICTS), F.lit(False)) & (path != "/robots.txt")
