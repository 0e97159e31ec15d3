"""Connected components of a link table, by repeated contraction.

Each round every node moves to its smallest neighbour under a fixed random order, links
are rewritten to the nodes' new places, and links inside one place vanish. A hub with
any number of links contracts in one round, and chains shrink by a constant factor, so
few rounds suffice. All work is joins and partial aggregates on thin rows; nothing of a
component is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the smallest node it can reach.

    Links count in both directions; rows with a null end, repeated links and links from
    a node to itself change nothing. Nodes must be longs.
    """
    # xxhash64 maps longs one to one, so scrambled names are unique and order nodes at random.
    ends = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"))
    names = (links.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
             .select("node", F.xxhash64("node").alias("place")))
    places = names
    open_links = stored(ends.where("u <> v").distinct(), "component-links")
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("v", "u"))
        moves = stored(both.groupBy("u").agg(F.min("v").alias("least"))
                       .select("u", F.least("u", "least").alias("to")), "component-moves")
        places = (places.join(moves, places.place == moves.u, "left")
                  .select("node", F.coalesce("to", "place").alias("place")))
        left = moves.select("u", F.col("to").alias("new_u"))
        right = moves.select(F.col("u").alias("v"), F.col("to").alias("new_v"))
        open_links = stored(open_links.join(left, "u").join(right, "v").where("new_u <> new_v")
                            .select(F.least("new_u", "new_v").alias("u"), F.greatest("new_u", "new_v").alias("v"))
                            .distinct(), "component-links")
    places = stored(places, "component-places")
    least = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(least, "place").select("node", "component")
