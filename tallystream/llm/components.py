"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, component.

    ``links`` has two columns of one type, in any direction, repeats allowed; rows with
    a null and links of a node to itself count for nothing, and nodes without other
    links are not returned. Each round links every node to the smallest neighbour of
    its neighbours (large star, then small star) until nothing changes, in about the
    logarithm of the longest path. Each round is written to the shared folder. The
    smallest neighbours are written before they are joined, so that Spark can split
    the rows of a node that has very many neighbours.
    """
    a, b = links.columns
    pairs = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links"
    )
    while not are_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = materialize(both.groupBy("node").agg(F.min("near").alias("least")), "least-near")
        larger = (
            both.where("near > node").join(smallest, "node")
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
        )
        larger = materialize(larger.unionByName(smallest.where("least < node").select("node", F.col("least").alias("near"))).distinct(), "large-star")
        smallest = materialize(larger.groupBy("node").agg(F.min("near").alias("least")), "least-near")
        nearer = larger.join(smallest, "node").where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        pairs = materialize(nearer.unionByName(smallest.select("node", F.col("least").alias("near"))).distinct(), "small-star")
    return pairs.select("node", F.col("near").alias("component")).unionByName(
        pairs.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )


def are_stars(pairs: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = pairs.select("node", F.lit(1).alias("links")).unionByName(pairs.select("near", F.lit(0).alias("links")).distinct().withColumnRenamed("near", "node"))
    return ends.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
