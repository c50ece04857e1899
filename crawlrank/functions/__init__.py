"""Column expressions: edge-line parsing, link-file lines, URL hosts, rank text."""

from crawlrank.functions.numbers import RANK_NUMBER, java_double_text, rank_line_parts
from crawlrank.functions.text import (
    EDGE_CONTROLS,
    LINE_END,
    is_blank,
    lenient_edge,
    split_lines,
    strict_edge,
    strip_controls,
)
from crawlrank.functions.urls import EMPTY_HOST_URL, HOST_URL, host_kind, host_of, host_pair

__all__ = [
    "EDGE_CONTROLS",
    "EMPTY_HOST_URL",
    "HOST_URL",
    "LINE_END",
    "RANK_NUMBER",
    "host_kind",
    "host_of",
    "host_pair",
    "is_blank",
    "java_double_text",
    "lenient_edge",
    "rank_line_parts",
    "split_lines",
    "strict_edge",
    "strip_controls",
]
