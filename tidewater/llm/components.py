"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from tidewater.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Alternating large-star and small-star steps: each replaces links by links to
    a smaller neighbour, so a hub's links are never gathered in one group, and
    the number of steps grows with the logarithm of the graph's size.  Each step
    is written to the shared folder, so a lost executor repeats one step only.
    """
    edges = written(_down(links), "links")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.join(least, "a").where("b > a").select("b", "m"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select("b", "m").union(least.select("a", "m"))
        edges = written(_down(small), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def linked_in_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                      refine: Callable[[DataFrame], DataFrame] | None = None, every_hub: bool = False, small: int = 0) -> DataFrame:
    """``node``, ``root`` of all nodes linked with another; ``members`` (``bucket``, ``node``) says who may be linked.

    ``verify`` keeps the true links of pairs (``a``, ``b``).  Every node is first
    compared with the most central node of its buckets: the one that shares its
    buckets with the most others.  Copies with edits of their own may be too far
    from each other, but they are all near the text they come from, and that is
    the central one.  Nodes that this leaves outside their bucket's largest
    component are then compared with the other components there.  So all links
    count, but the pairs inside a component aren't listed, and a large group of
    near copies costs time in proportion to its size.  ``refine`` may deal the
    nodes of unsettled buckets into smaller ones first, in which all links still
    meet; buckets of up to ``small`` nodes stay as they are.  Smaller buckets may
    have a ``side``: nodes of side 1 are compared with those of side -1 only, and
    nodes of side 0 with one another.

    A node is first compared with the central node that most of its buckets
    name, or with ``every_hub`` with those of all its buckets.  That suits nodes
    with many buckets: one that misses the link to one hub finds another, so
    few of a large loose group are left for the second comparison.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(sizes, "bucket").select("bucket", "node", "size"), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("others"))
    hubs = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("others", "node"))["node"].alias("hub"))
    first = members.join(hubs, "bucket").where("node != hub").groupBy("node", "hub").agg(F.count("*").alias("n"))
    if not every_hub:
        first = first.groupBy("node").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    links = written(verify(first.select(F.col("node").alias("a"), F.col("hub").alias("b"))), "verified")
    roots = connected_components(links)

    placed = _placed(members, roots)
    if refine:
        unsettled = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n")).where("least < most")
        unsettled = placed.join(unsettled, "bucket")
        finer = _placed(refine(unsettled.where(F.col("n") > small).select("node").distinct()), roots)
        rest = unsettled.where(F.col("n") <= small).select("bucket", "node", "root", *(F.lit(0).alias(c) for c in finer.columns if c == "side"))
        placed = finer.unionByName(rest) if small else finer
    largest = (placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest")))
    sides = [c for c in placed.columns if c == "side"]
    strays = placed.join(largest, "bucket").where("root != largest").select("bucket", F.col("node").alias("a"), F.col("root").alias("root_a"), *((-F.col(c)).alias(c) for c in sides))
    pairs = (strays.join(placed, ["bucket", *sides]).where("root_a != root")
             .select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b")).distinct())
    more = written(verify(pairs), "verified")
    return connected_components(links.union(more)) if more.take(1) else roots


def _placed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Each member of a bucket with its component so far."""
    return written(members.join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"), *(c for c in members.columns if c == "side")), "placed")


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    a, b = (F.col(f"`{c}`") for c in links.columns)
    return links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
