"""Link analysis of web crawls on Spark.

Turns a versioned crawl store into page edges, reduces page links to a host
graph, ranks pages or hosts with a damped link-authority score, and reads and
writes plain-text edge and rank lists.
"""

__version__ = "0.1.0"
