"""Connected components by alternating star contractions on DataFrames.

Links are kept as (node, lower node). Each round points every node's neighbours at the
smallest node around it, first the larger neighbours, then the smaller ones. Components
become stars around their smallest node after a number of rounds that grows with the
logarithm of their size, and the number of links never grows.

One node can end up with most of all links, so no step brings the links of a node together:
the smallest neighbours are written with the number of links they are for, and those of busy
nodes are broadcast when they are joined back. Each round's links are written to the shared
checkpoint folder: lineage stays one round deep, and a lost executor rereads files instead of
recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import busy_lookup
from marketlens.session import materialize


def _lowest_around(links: DataFrame) -> DataFrame:
    """Each node's smallest ``lower``, as ``least``, and its number of links."""
    lowest = links.groupBy("node").agg(F.min("lower").alias("least"), F.count(F.lit(1)).alias("n_links"))
    return materialize(lowest, "component_lowest")


def _larger_to_lowest(links: DataFrame) -> DataFrame:
    around = links.unionByName(links.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
    lowest = _lowest_around(around).select(F.col("node").alias("lower"), F.least("node", "least").alias("least"), "n_links")
    return busy_lookup(links, lowest, "lower", "n_links").select("node", F.col("least").alias("lower")).distinct()


def _smaller_to_lowest(links: DataFrame) -> DataFrame:
    lowest = _lowest_around(links)
    moved = busy_lookup(links, lowest, "node", "n_links").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
    kept = lowest.select("node", F.col("least").alias("lower"))
    return moved.where(F.col("node") != F.col("lower")).unionByName(kept).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none: each component is then a star."""
    up = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("lower").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = up.unionByName(down).groupBy("node").agg((F.sum("up") + F.max("down")).alias("ends"))
    return ends.where("ends > 1").isEmpty()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, label) for every node that has a link to another one.

    ``links`` holds one link per row in columns ``a`` and ``b``, in any order and with any
    repetition; rows with a NULL end are ignored. ``label`` is the smallest node of the component.
    """
    now = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "component_links",
    )
    while not _settled(now):
        larger = materialize(_larger_to_lowest(now), "component_links")
        now = materialize(_smaller_to_lowest(larger), "component_links")
    roots = now.select(F.col("lower").alias("node"), F.col("lower").alias("label")).distinct()
    return now.select("node", F.col("lower").alias("label")).unionByName(roots)


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Return (node, label): nodes that share a group, directly or through others, share a label.

    ``label`` is the smallest node of the component. Nodes with only NULL groups are not returned.
    """
    members = materialize(
        memberships.select(F.col(node).alias("member"), F.col(group).alias("grp")).dropna().distinct(),
        "component_members",
    )
    first = members.groupBy("grp").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("n_members"))
    links = busy_lookup(members, materialize(first, "component_groups"), "grp", "n_members")
    labels = linked_components(links, "member", "first")
    return (
        members.select(F.col("member").alias("node"))
        .distinct()
        .join(labels, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("label", "node").alias("label"))
    )
