"""Named queries over a crawl dataset folder, and the path-based jobs.

Every query is a function ``(spark, base)`` returning a DataFrame, where
``base`` is the folder holding the crawl tables.
"""
