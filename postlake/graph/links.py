"""A partitioned, cached edge list for iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

# To limit skew, up to MAX_HUBS nodes with out-degree >= HUB_LINKS have their edges salted across HUB_SHARDS shards.
HUB_LINKS = 100_000
HUB_SHARDS = 512
MAX_HUBS = 1024


class PartitionedEdges:
    """Edges from ``source`` to ``target``, partitioned and sorted once so each iteration shuffles only node values.

    Use as a context manager. ``edges`` should be read from a saved table, from which Spark can recompute
    cached partitions if an executor is lost.
    """

    def __init__(self, edges: DataFrame):
        degrees = edges.groupBy("source").count().filter(col("count") >= HUB_LINKS)
        self._is_hub = col("source").isin(
            [hub.source for hub in degrees.orderBy(desc("count")).take(MAX_HUBS)]
        )
        shard = when(self._is_hub, pmod(F.hash("target"), lit(HUB_SHARDS))).otherwise(0)
        sharded = edges.withColumn("_shard", shard).repartition("source", "_shard")
        self._edges = sharded.sortWithinPartitions("source", "_shard")

    def __enter__(self) -> PartitionedEdges:
        # The planner uses a cached table's partitioning only after the cache is materialized.
        self._edges.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def follow(self, node_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to ``node_values`` on its source ``node``."""
        shards = explode(
            sequence(lit(0), when(self._is_hub, HUB_SHARDS - 1).otherwise(0))
        )
        replicated = node_values.withColumnRenamed("node", "source").withColumn(
            "_shard", shards
        )
        return self._edges.join(replicated, ["source", "_shard"], how).drop("_shard")
