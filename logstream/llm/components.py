"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstream.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; root is the smallest node that its links reach.

    ``links`` has long columns ``a`` and ``b``; their order, repeats and self-links don't matter,
    and links with a null end are ignored. Each pass hooks every node to its smallest neighbour,
    follows those hooks, and replaces the links by links between the nodes that are left, so the
    table at least halves. The joins read written tables, so Spark can split a node with many links.
    """
    spark = links.sparkSession
    links = written(_between_different(links.select("a", "b")), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
            .select("node", F.least("node", "next").alias("root")),
            "hooks",
        )
        for _ in range(2):
            hooks = written(_follow(hooks, hooks), "hooks")
        labels = written(_follow(labels, hooks), "labels") if labels else hooks
        links = written(_between_different(
            links.join(hooks.toDF("a", "a_root"), "a").join(hooks.toDF("b", "b_root"), "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))), "links")
    return labels or spark.createDataFrame([], "node long, root long")


def _follow(labels: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace each root by the node that it is hooked to, if any."""
    return labels.join(hooks.toDF("root", "further"), "root", "left").select(
        "node", F.coalesce("further", "root").alias("root"))


def _between_different(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
