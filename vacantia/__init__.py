"""vacantia: Spark-native analytics for job-offer feeds.

Raw search-API pages land as JSON blocks, are normalised into a bronze offer table, enriched into staging documents,
split into silver tables and joined into a gold offer table. Dashboard-style reports (search, facets, rankings, map
groups) and pipeline-health reports run on top. Every operator takes and returns DataFrames; nothing is collected to
the driver.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
