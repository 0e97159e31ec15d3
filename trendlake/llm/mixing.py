"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words: its weight's share of the total, but no more
than a few times what it has; what it can't take is shared out again by weight. Its
documents are laid end to end, each as long as its expected number of copies, from one
random offset on; a document is taken once per integer boundary that falls on it. Copies
of a document thus differ from the expectation by less than one, and since documents of
like size lie together, the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlake.llm.ranks import with_rank

MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Number of words in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): the table's sources in code point order, null last, weigh 1 to ``cycle``, repeating."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", (place % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Each source's target: its weight's share of all words, at most ``most_copies`` times its own.

    ``sizes`` has source and source_size. Sources are taken in the order in which they
    reach their limit; one is limited if an equal share per weight of what the earlier
    ones leave would exceed it. A source without a weight, or with weight 0, gets nothing.
    """
    wanted = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").alias("weight"))
    table = (sizes.join(wanted, sizes.source.eqNullSafe(wanted.named), "left")
             .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                     (F.col("source_size") * most_copies).cast("double").alias("limit")))
    order = W.orderBy(F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).asc_nulls_last(),
                      F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    left_words = total - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("limit"))).over(earlier), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    table = table.withColumn("level", F.when(F.col("weight") > 0, left_words / left_weight))
    limited = F.col("limit") <= F.col("level") * F.col("weight")
    # The level after the last limited source holds for all that follow.
    level = F.min(F.when(~limited, F.struct((F.col("limit") / F.col("weight")).alias("reach"), "level"))).over(everything)
    target = F.when(F.col("weight") <= 0, 0.0).when(limited, F.col("limit")).otherwise(F.least("limit", level["level"] * F.col("weight")))
    return table.select("source", "source_size", target.cast("double").alias("target"))


def mixed(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 0,
          name: str = "mix") -> DataFrame:
    """Add a struct column ``name``: size, source_size, target and copies (how often the mix takes the row).

    Takes doc_id, text and source and keeps every column; a column already called
    ``name`` is replaced. ``weights`` has source and weight; null is a source of its own.
    A null or empty text has size 0, takes part in the draw, and brings no words. Repeated
    rows are drawn one by one. The same table and seed always give the same mix; an empty
    table gives an empty one.
    """
    own = docs.drop(name).withColumn("__mix_size", word_count())
    sizes = own.groupBy("source").agg(F.sum("__mix_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_copies).select(
        F.col("source").alias("__mix_source"), F.col("source_size").alias("__mix_all"), F.col("target").alias("__mix_target"))
    # Twelve classes an octave: sizes in one class differ by 6 % at most.
    class_ = F.when(F.col("__mix_size") > 0, F.floor(12 * F.log2("__mix_size"))).otherwise(-1)
    ranked = with_rank(own.withColumn("__mix_class", class_), ["source"], ["doc_id", "__mix_size"], "__mix_rank",
                       strata=["__mix_class"])
    rated = ranked.join(targets, ranked.source.eqNullSafe(targets["__mix_source"]))
    rate = F.when(F.col("__mix_all") > 0, F.col("__mix_target") / F.col("__mix_all")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate * (F.col("__mix_rank") + 1) + offset) - F.floor(rate * F.col("__mix_rank") + offset)
    facts = F.struct(F.col("__mix_size").alias("size"), F.col("__mix_all").alias("source_size"),
                     F.col("__mix_target").alias("target"), F.least(copies, F.lit(most_copies)).cast("int").alias("copies"))
    return rated.withColumn(name, facts).select(*[c for c in docs.columns if c != name], name)


def repeated(mix: DataFrame, name: str = "mix") -> DataFrame:
    """The mix itself: every row as often as it was taken, without the column ``name``."""
    return (mix.where(F.col(name)["copies"] > 0)
            .withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name)["copies"]))).drop(name))
