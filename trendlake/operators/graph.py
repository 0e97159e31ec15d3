"""Connected clusters of tags that trending entries carry together.

Each entry links its tags as a star around its smallest tag instead of a clique, which
gives the same components with edges linear in the number of tags. Components are
then found by contraction: every round each place moves to its least neighbour, links are
rewritten to the new places, and links inside one place vanish. Settled clusters have no
links left, so later rounds only touch what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.parsing import normalize_tag
from trendlake.session import cut_lineage


def tag_edges(silver: DataFrame) -> DataFrame:
    """Undirected (src, dst) edges linking each entry's tags to its smallest tag, plus every tag itself."""
    tags = F.array_sort(F.array_distinct(F.filter(F.transform("tags", normalize_tag), lambda t: t.isNotNull())))
    rows = silver.where(F.col("tags").isNotNull()).select(tags.alias("t")).where(F.size("t") > 0)
    star = rows.select(F.col("t")[0].alias("hub"), F.explode("t").alias("tag")).distinct()
    return star


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component) with component = least node id of the node's connected component.

    ``edges`` has columns (a, b), treated as undirected; ``nodes`` has column ``node``.
    """
    # A hash in front puts the names in random order, which keeps the number of rounds small.
    place = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("name"))
    places = cut_lineage(nodes.select("node").distinct().select("node", place("node").alias("place")))
    links = cut_lineage(edges.where("a <> b").select(place("a").alias("u"), place("b").alias("v")).distinct())
    while not links.isEmpty():
        both = links.union(links.select("v", "u"))
        moves = cut_lineage(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to")))
        places = (places.join(moves.withColumnRenamed("u", "place"), "place", "left")
                  .select("node", F.coalesce("to", "place").alias("place")))
        links = cut_lineage(
            links.join(moves.withColumnRenamed("to", "new_u"), "u")
            .join(moves.select(F.col("u").alias("v"), F.col("to").alias("new_v")), "v").where("new_u <> new_v")
            .select(F.least("new_u", "new_v").alias("u"), F.greatest("new_u", "new_v").alias("v")).distinct())
    places = cut_lineage(places)
    least = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(least, "place").select("node", "component")


def tag_components(silver: DataFrame) -> DataFrame:
    """Each normalised tag with its component (least tag in it) and the component's size."""
    star = tag_edges(silver)
    nodes = star.select(F.col("tag").alias("node")).distinct()
    edges = star.where(F.col("hub") != F.col("tag")).select(F.col("hub").alias("a"), F.col("tag").alias("b"))
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "component_size")
