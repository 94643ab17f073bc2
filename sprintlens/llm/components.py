"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``, labelled by its smallest node.

    Each pass rewires every node's larger neighbours, then its smaller ones,
    to the smallest neighbour. Links never outnumber the input's, and the
    number of passes grows with the logarithm of the longest chain. A node
    that a large share of links touches is only joined with its one minimum,
    and its minimum is taken in part before the shuffle. Links with a null
    end are ignored; a node linked to itself alone is its own component.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = ends.where("a = b").select(F.col("a").alias("node")).distinct()
    links = _high_low(ends.where("a != b"))
    links, state = _settled(links)
    while state[0]:
        links, new_state = _settled(_small_star(_large_star(links)))
        if new_state == state:
            break
        state = new_state
    found = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("node")).unionByName(nodes).distinct()
    roots = roots.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(roots)


def _high_low(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _settled(links: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The links, written out, with their number and checksum."""
    links = stored(links, "links")
    mark = F.sum(F.xxhash64("hi", "lo") % F.lit(1 << 31))
    n, total = links.agg(F.count(F.lit(1)), mark).first()
    return links, (n, total or 0)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    low = links.groupBy("hi").agg(F.min("lo").alias("low")).withColumnRenamed("hi", "lo")
    moved = links.join(low, "lo", "left")
    return moved.select("hi", F.coalesce("low", "lo").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = links.join(low, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(low.select("hi", F.col("low").alias("lo"))).distinct()
