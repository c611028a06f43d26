"""farebox: taxi-trip analytics on Spark.

Raw trip files are cleaned into one enriched trip table; summaries, dashboard
tables, demand groups and a boosted-tree demand model are computed from it with
DataFrame and MLlib operations that run over the whole dataset.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
