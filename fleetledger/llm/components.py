"""Connected components of an undirected graph, for graphs that only the cluster can hold."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, which all machines see. A local session may do
    without one and gets a new temporary folder; on a cluster that would lose data."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return tempfile.mkdtemp(prefix="checkpoints-")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Rows stored by checkpoint() in the session's shared folder, so that a lost executor
    costs no recomputation of earlier rounds."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (u, v); component is its smallest node.

    Alternates two star operations: first each node's larger neighbours are linked to
    its smallest neighbour, then each node and its smaller neighbours are. The graph
    stays within its components, shrinks towards one star per component and is done
    when a pass changes nothing, after about log2 of the longest path. Minima are
    aggregated before they are joined back, so a node with very many neighbours is
    split over tasks. Loops and repeated edges do no harm.
    """
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    edges, before = cut_lineage(down.distinct()), None
    while (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Every edge (u, v) with u > v: u is a larger neighbour of v.
        large = edges.join(least.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = cut_lineage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
