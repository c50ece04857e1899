"""Sources and sinks: the crawl tables, edge and rank text, a file-based store."""
from crawlrank.sources.tables import (
    crawl_objects,
    crawl_shards,
    link_lines,
    rank_lines,
    read_table,
)
from crawlrank.sources.textio import (
    parse_edge_text,
    parse_rank_text,
    read_edges,
    read_lines,
    read_ranks,
    write_edges,
    write_lines,
    write_ranks,
    write_sharded_edges,
)

__all__ = [
    "crawl_objects",
    "crawl_shards",
    "link_lines",
    "parse_edge_text",
    "parse_rank_text",
    "rank_lines",
    "read_edges",
    "read_lines",
    "read_ranks",
    "read_table",
    "write_edges",
    "write_lines",
    "write_ranks",
    "write_sharded_edges",
]
