"""Connected components of a graph given as a table of links, by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.storage import new_run_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; every link has a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def _written(links: DataFrame) -> DataFrame:
    path = new_run_dir(links.sparkSession, "components")
    links.write.option("compression", "zstd").parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return (node, component) for every linked node but each component's smallest.

    `links` has two columns of comparable values, in either order. Each round is
    written to the shared folder; a node with many links is only ever aggregated
    or joined, never gathered into one group. Nulls and loops are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = _written(links.where("a != b").distinct())
    state = None
    while True:
        links = _written(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
