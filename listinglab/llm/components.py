"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from listinglab.functions.reshape import explode_records
from listinglab.llm.batches import compute_num_blocks
from listinglab.llm.scratch import join_aggregates
from listinglab.sources.workspace import checkpoint, checkpoint_with_metrics

EDGES_PER_TASK = 1_000_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edge list with the minimum node ID in its `component`.

    Self-loops are ignored. The iteration count grows logarithmically with component size,
    regardless of diameter. Adjacency lists are never collected: the minimum neighbour is
    aggregated and joined back, so high-degree nodes do not become hot keys.
    """
    high = col("high")
    low = col("low")
    min_node = col("least")
    edges_df = pairs_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges_df, metrics = checkpoint_with_metrics(edges_df.where(high != low))
    # The session's partition count is sized for the documents, which far outnumber the edges.
    num_partitions = compute_num_blocks(
        pairs_df.sparkSession, metrics["rows"], EDGES_PER_TASK
    )
    edges_df = edges_df.coalesce(num_partitions)
    while True:
        neighbours_df = edges_df.select(
            explode_records(
                [{"node": high, "other": low}, {"node": low, "other": high}]
            )
        )
        min_max_aggs = least("node", F.min("other")).alias("least"), F.max(
            "other"
        ).alias("most")
        nodes_df, metrics = checkpoint_with_metrics(
            neighbours_df.groupBy("node").agg(*min_max_aggs).coalesce(num_partitions),
            unsettled=count_if((min_node < col("node")) & (min_node < col("most"))),
        )
        if not metrics["unsettled"]:
            return nodes_df.select("node", min_node.alias("component"))
        large_star_df = edges_df.join(nodes_df, low == col("node")).select(
            high, min_node.alias("low")
        )
        large_star_df = checkpoint(large_star_df).coalesce(num_partitions)
        min_neighbour_df = (
            large_star_df.groupBy(high)
            .agg(F.min(low).alias("least"))
            .coalesce(num_partitions)
        )
        large_star_df = join_aggregates(large_star_df, min_neighbour_df, "high")
        new_high = when(low == min_node, high).otherwise(low)
        edges_df = large_star_df.select(
            new_high.alias("high"), min_node.alias("low")
        ).distinct()
        edges_df = checkpoint(edges_df.coalesce(num_partitions))
