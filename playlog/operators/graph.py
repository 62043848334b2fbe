"""PageRank and connected components of graphs held as edge DataFrames.

Each iteration of PageRank is one join of the normalized edges with the current scores
and one aggregation by target; the mass of nodes without out-edges is one
scalar per iteration. Scores are checkpointed to the session's reliable
checkpoint folder every iteration, so lineage stays short and a lost
executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import checkpoint_root


# Edges held by one partition of the normalized edge table.
EDGES_PER_PARTITION = 1_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    checkpoint_every: int = 5,
) -> DataFrame:
    """``(node, score)`` for every node on an edge; scores sum to 1.

    Out-weights are normalized per source; nodes without out-edges spread
    their score uniformly. Iterates until the L1 change of one step is below
    ``tol``, measured every ``checkpoint_every`` steps.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Edges are hashed by source once, so each step joins scores to edges
    # without moving the edges. Their partition count follows the graph's size
    # (about a million edges per partition, at least one per core), because explicit partitioning is not coalesced later;
    # the per-step aggregation and node join are left to adaptive execution.
    edge_rows = edges.count()
    parts = max(
        spark.sparkContext.defaultParallelism,
        -(-edge_rows // EDGES_PER_PARTITION),
    )
    out = edges.groupBy(src).agg(F.sum(weight).alias("_out"))
    links = (
        edges.join(out, src).select(F.col(src).alias("_s"), F.col(dst).alias("_d"),
                                    (F.col(weight) / F.col("_out")).alias("_p"))
        .repartition(parts, "_s")
        .checkpoint()
    )
    nodes = (
        edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
        .join(out.select(F.col(src).alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    ranks = nodes.withColumn("score", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").count() / n
    cached: list[DataFrame] = []
    for i in range(1, max_iter + 1):
        contrib = (
            links.join(ranks.select(F.col("node").alias("_s"), F.col("score").alias("_r")), "_s")
            .groupBy(F.col("_d").alias("node")).agg(F.sum(F.col("_p") * F.col("_r")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        score = (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("score")
        dangling_sum = F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0))
        if i % checkpoint_every:
            # A plain step refers to the previous scores once, so cached steps stay a short chain.
            ranks = nodes.join(contrib, "node", "left").select("node", "dangling", score).cache()
            cached.append(ranks)
            dangling_mass = ranks.agg(dangling_sum).first()[0]
            continue
        # Every few steps: measure the change, then checkpoint to cut the lineage.
        step = ranks.join(contrib, "node", "left").select(
            "node", "dangling", score, F.col("score").alias("_old")
        ).checkpoint()
        change, dangling_mass = step.agg(F.sum(F.abs(F.col("score") - F.col("_old"))), dangling_sum).first()
        for c in cached:
            c.unpersist()
        cached = []
        ranks = step.select("node", "dangling", "score")
        if change < tol:
            return ranks.select("node", "score")
    raise RuntimeError(f"scores still change by more than {tol} after {max_iter} steps; allow more steps or a larger tol")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(src, dst)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    graph shrinks to one star per component in a number of steps that grows
    with the logarithm of its size. No node's neighbours are gathered in one place.
    """
    checkpoint_root(edges.sparkSession)

    def smallest(links: DataFrame) -> DataFrame:
        return links.join(links.groupBy("src").agg(F.min("dst").alias("low")), "src")

    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(links.select("dst", "dst").distinct())
        before = state
        both = smallest(links.union(links.select("dst", "src")))
        links = both.where("dst > src").select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        lower = smallest(links)
        links = lower.where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(lower.select("src", "low"))
        links = links.distinct().checkpoint()
