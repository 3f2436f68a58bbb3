"""Iterative graph jobs over edge tables: connected components and PageRank.

Both are loops of joins and aggregations over DataFrames; the driver only
decides when to stop (from one number per iteration).  Every iteration is
written as a Parquet table in a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``) and read back.  That cuts the plan as well
as the lineage: each iteration refers to the previous one several times, so a
plan that kept the history (which ``checkpoint()`` still does for statistics)
would grow geometrically.  A lost executor recomputes only the current
iteration from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import run_dir

# Out-edges of a node that are stored in one row.
EDGE_LIST = 1000


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` (treated as
    undirected).  Each round ties a node's larger neighbours to the smallest node
    among them, then the smaller ones likewise.  That keeps the components and
    flattens them into stars around their smallest node; the loop ends when the
    edges stay as they are.  Long paths take a number of rounds that grows with
    the logarithm of their length.
    """
    folder = run_dir(nodes.sparkSession, "components")

    def tied(pairs: DataFrame) -> DataFrame:
        """Each pair (centre, other) as an edge from the other to the centre's smallest node."""
        least = pairs.groupBy("src").agg(F.least("src", F.min("dst")).alias("_least"))
        return pairs.join(least, "src")

    def facts(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    down = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    stars, before, turn = _stored(down, folder, "edges"), None, 0
    while (now := facts(stars)) != before:
        before, turn = now, turn + 1
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = tied(both).where("dst > src").select(F.col("dst").alias("src"), F.col("_least").alias("dst")).distinct()
        larger = _stored(larger, folder, f"larger-{turn}")
        smaller = tied(larger)
        ends = F.explode(F.array("src", "dst")).alias("src")
        stars = _stored(smaller.select(ends, F.col("_least").alias("dst")).where("src <> dst").distinct(), folder, f"stars-{turn}")
    centres = stars.select(F.col("src").alias("node"), F.col("dst").alias("_centre"))
    return nodes.select("node").distinct().join(centres, "node", "left").select("node", F.coalesce("_centre", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iterations: int = 300,
             check_every: int = 5) -> DataFrame:
    """``node, pr`` for a weighted directed graph ``src, dst, weight``.

    Nodes are all endpoints.  Transition probabilities are the edge weight over
    the source's total out-weight; rank mass of nodes without out-edges is
    spread evenly; teleport probability is ``1 - damping``.  Iterates until no
    value changes by more than ``tol`` relative to itself; the remaining error
    is then at most about ``tol * damping / (1 - damping)`` relative.
    Raises an error if that takes more than ``max_iterations``.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "pagerank")
    # Stored first: they are read several times, and may take long to work out.
    edges = _stored(edges.select("src", "dst", "weight"), folder, "edges")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = _stored(nodes, folder, "nodes")
    n = nodes.count()
    of_source = Window.partitionBy("src")
    out = edges.withColumn("_out", F.sum("weight").over(of_source)).withColumn("_place", F.row_number().over(of_source.orderBy("dst")))
    # An iteration joins lists of edges, which are far fewer rows than edges.
    lists = out.groupBy("src", F.expr(f"(_place - 1) div {EDGE_LIST}").alias("_list")).agg(
        F.collect_list(F.struct("dst", (F.col("weight") / F.col("_out")).alias("p"))).alias("_to")
    )
    trans = _stored(lists.select("src", "_to"), folder, "trans")
    sources = trans.select(F.col("src").alias("node"), F.lit(False).alias("_dangling")).distinct()
    # The rank table carries each node's dangling flag, so an iteration needs
    # one join with the edges and one with its own previous values.
    pr = nodes.join(sources, "node", "left").select("node", F.lit(1.0 / n).alias("pr"), F.coalesce("_dangling", F.lit(True)).alias("_dangling"))
    pr = _stored(pr, folder, "pr-0")
    for i in range(max_iterations):
        # A scalar subquery: the rank mass held by nodes without out-edges.
        dangling = pr.where("_dangling").select(F.sum("pr")).scalar()
        sent = trans.join(pr.select(F.col("node").alias("src"), "pr"), "src").select("pr", F.inline("_to"))
        flow = sent.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("pr") * F.col("p")).alias("_in"))
        value = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.coalesce(dangling, F.lit(0.0)) / n)
        new = pr.withColumnRenamed("pr", "_old").join(flow, "node", "left").select("node", value.alias("pr"), "_dangling", "_old")
        new = new.select("node", "pr", "_dangling", (F.abs(F.col("pr") - F.col("_old")) / F.col("pr")).alias("_change"))
        pr = _stored(new, folder, f"pr-{i + 1}")
        if (i + 1) % check_every == 0 and pr.select(F.max("_change")).first()[0] < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by more than {tol} after {max_iterations} iterations")
    return pr.select("node", "pr")
