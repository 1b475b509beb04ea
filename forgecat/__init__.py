"""forgecat: catalog analytics for public source repositories, on Spark.

The package turns two raw feeds (landed search-result pages and an
enrichment attempt log) into a keyed repository catalog, cuts the skewed
stars-by-creation-day keyspace into bounded windows, measures how much of
that keyspace a crawl has covered, and publishes rankings, language, topic
and growth summaries, project-health metrics and a faceted search.

Every operator takes and returns DataFrames; nothing unbounded is collected
to the Spark driver.
"""

__version__ = "0.1.0"
