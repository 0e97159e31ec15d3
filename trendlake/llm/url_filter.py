"""Accept or reject URLs by rules, and the rest by two character language models.

URLs that a rule decides teach two variable-order Markov models, one of accepted and one
of rejected URLs. A character's probability after its longest context is mixed with that
after ever shorter contexts, so rare contexts lean on common ones. A URL's score is the
difference of its log-likelihoods by character. The threshold is where the scores of
decided URLs, each scored by models of the other half, divide accepted from rejected best.
Everything is joins and aggregates over distinct URLs and character runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlake.llm.tables import stored

#: (verdict, host, path prefix): a rule holds for the host, its subdomains, and paths that begin so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Longest context in characters, and how many sightings a shorter context's opinion is worth.
ORDER = 4
PRIOR = 4.0
ALPHABET = 256
SCORE_BINS = 400
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first :// up to /, ?, # or the end, A-Z in lower case. Path: then up to ?, # or the end."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """What the models read: the whole URL after its scheme, the host in lower case; a URL without :// as it stands."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    host, _ = host_and_path(url)
    return F.when(at > 0, F.concat(host, F.substr(url, at + 3 + F.length(host)))).otherwise(url)


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null if none does."""
    choices = []
    for verdict, domain, prefix in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(prefix))
        choices.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))))
    return F.coalesce(*choices)


def _runs(urls: DataFrame) -> DataFrame:
    """Each URL's characters, with up to ORDER characters before each."""
    framed = F.concat(F.lit(START * ORDER), "address", F.lit(END))
    places = F.sequence(F.lit(1), F.length("address") + 1)
    return urls.select("*", F.explode(F.transform(places, lambda i: F.substr(framed, i, F.lit(ORDER + 1)))).alias("run"))


def _model(runs: DataFrame) -> DataFrame:
    """Log-likelihood differences of every run, from the first half of the URLs, the second, and both."""
    kinds = [f"{verdict}_{half}" for verdict in ("allow", "block") for half in (0, 1)]
    counts = stored(runs.groupBy("run").agg(*[
        F.sum(F.when((F.col("verdict") == k[:5]) & (F.col("half") == int(k[-1])), 1).otherwise(0)).alias(k) for k in kinds]),
        "url-runs")
    columns = [f"{verdict}_{half}" for verdict in ("allow", "block") for half in (0, 1, 2)]
    below = None
    for order in range(ORDER + 1):
        seen = counts.groupBy(F.right("run", F.lit(order + 1)).alias("tail")).agg(*[F.sum(k).alias(k) for k in kinds])
        seen = seen.withColumns({f"{v}_2": F.col(f"{v}_0") + F.col(f"{v}_1") for v in ("allow", "block")})
        seen = seen.withColumn("context", F.left("tail", F.lit(order)))
        totals = seen.groupBy("context").agg(*[F.sum(c).alias(f"all_{c}") for c in columns])
        joined = seen.join(totals, "context")
        if below is None:
            chance = {c: F.lit(1.0 / ALPHABET) for c in columns}
        else:
            joined = joined.withColumn("shorter", F.right("tail", F.lit(order))).join(below, "shorter")
            chance = {c: F.col(f"p_{c}") for c in columns}
        below = joined.select(F.col("tail").alias("shorter"), *[
            ((F.col(c) + PRIOR * chance[c]) / (F.col(f"all_{c}") + PRIOR)).alias(f"p_{c}") for c in columns])
    return below.select(F.col("shorter").alias("run"), *[
        (F.log(f"p_allow_{half}") - F.log(f"p_block_{half}")).alias(f"gain_{half}") for half in (0, 1, 2)])


def _threshold(scores: DataFrame) -> float:
    """The score from which URLs are accepted, halfway between the best two bins; 0 without examples of both."""
    fair = F.when(F.col("half") == 0, F.col("score_1")).otherwise(F.col("score_0"))
    width = 10.0 / SCORE_BINS
    bins = (scores.where("verdict IS NOT NULL")
            .select("verdict", F.greatest(F.lit(-SCORE_BINS), F.least(F.lit(SCORE_BINS), F.floor(fair / width))).alias("bin"))
            .groupBy("bin").agg(F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")))
    everything = W.partitionBy()
    below = W.orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    share = lambda c: F.coalesce(F.sum(c).over(below), F.lit(0)) / F.nullif(F.sum(c).over(everything), F.lit(0))
    lost = bins.select("bin", (share("good") + 1 - share("bad")).alias("lost"))
    return lost.agg(F.coalesce(F.min_by("bin", F.struct("lost", F.abs("bin"))) * width, F.lit(0.0)).alias("threshold")).first()["threshold"]


def judged(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and score.

    Takes page_id and url; other columns are ignored. A null url, or one without ://, has
    an empty host and path, fits no rule, and is judged by the models like any other. The
    models read whole URLs, query string and fragment included; rules see host and path alone.
    Repeated rows get the same answer; an empty table gives an empty result. The score is
    positive for URLs that look accepted, by character.
    """
    pages = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    addresses = (parts.select("address", rule_for(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
                 .groupBy("address").agg(F.min("verdict").alias("verdict"))
                 .withColumn("half", F.pmod(F.xxhash64("address"), F.lit(2))))
    runs = stored(_runs(addresses), "url-places")
    scores = stored(runs.join(_model(runs), "run").groupBy("address").agg(
        F.first("verdict").alias("verdict"), F.first("half").alias("half"),
        *[F.avg(f"gain_{half}").alias(f"score_{half}") for half in (0, 1, 2)]), "url-scores")
    limit = _threshold(scores)
    known = scores.select("address", F.col("score_2").alias("score"))
    ruled = parts.withColumn("ruling", rule_for(F.col("host"), F.col("path"), rules))
    guess = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return ruled.join(known, "address").select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", guess).alias("verdict"), "score", F.lit(limit).alias("threshold"))
