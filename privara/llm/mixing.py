"""Mix sources to target weights by temperature.

A source that holds the share p of all tokens gets a weight in proportion to
p**x. With x = 1 the corpus stays as it is, with x = 0 all sources weigh the same.
The exponent is found by bisection: the smallest at which no source is repeated
more often than allowed and the entropy of the weights stays within the target.

Each source is dealt into a fixed number of blocks by a hash of its documents.
Weights become copies of blocks: whole passes over all of a source's blocks, each
in an order of its own, and a last pass that ends when the source's token
budget is spent. So only a few numbers for each block are ever sorted or summed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privara.llm.storage import stored


def words_in(text: str | Column) -> Column:
    """Words of a text (runs of characters other than ASCII white space), a stand-in for its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def temperature(sources: DataFrame, max_repeats: float, max_entropy: float | None = None, budget: float | None = None) -> tuple[float, float]:
    """The exponent, and the tokens that a source gets for each unit of p**x; ``sources`` has ``tokens`` > 0 of each source.

    Without a ``budget`` the mix is as small as it can be with every document in it at least once.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0, 0.0
    share = F.col("tokens") / F.lit(float(total))

    def state(x: float) -> tuple[bool, float]:
        power = F.pow(share, F.lit(x))
        z, log, most, least = sources.agg(F.sum(power), F.sum(power * F.log(share)), F.max(F.pow(share, F.lit(x - 1))), F.min(F.pow(share, F.lit(x - 1)))).first()
        unit = budget / z if budget else total / least
        repeats, entropy = unit * most / total, math.log(z) - x * log / z
        return repeats <= max_repeats * (1 + 1e-9) and (max_entropy is None or entropy <= max_entropy + 1e-9), unit

    low, high = 0.0, 1.0
    fits, unit = state(low)
    if fits:
        return low, unit
    for _ in range(20):
        middle = (low + high) / 2
        low, high = (low, middle) if state(middle)[0] else (middle, high)
    return high, state(high)[1]


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, budget: float | None = None, source: str = "source", tokens: Column | None = None, blocks: int = 256, seed: int = 1) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for, and ``mix_epoch`` and ``mix_place``.

    ``mix_epoch`` counts a row's copies from 0. ``mix_place``, from 0 to 1, is where
    a copy stands in the mix: read in its order, every stretch has the sources in
    their target weights. ``max_entropy`` is in nats, ``budget`` in ``tokens``
    (words unless given). With a budget below the corpus' size rows are left out;
    without one none is. A source misses its budget by half a block at most.
    A NULL source is a source of its own. Sources without any token appear
    once. Columns of ``docs`` called like the new ones are replaced.
    """
    count = words_in("text") if tokens is None else tokens
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    block = F.pmod(key, F.lit(blocks)).cast("int").alias("block")
    sums = stored(docs.select(F.col(source).alias("source"), block, count.alias("tokens")).groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    sources = sums.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    known = sources.where("tokens > 0")
    x, unit = temperature(known, max_repeats, max_entropy, budget)
    total = known.agg(F.sum("tokens")).first()[0] or 1
    repeats = F.when(F.col("all") > 0, F.lit(unit) * F.pow(F.col("all") / F.lit(float(total)), F.lit(x)) / F.col("all")).otherwise(F.lit(1.0))
    whole = Window.partitionBy("source")
    deal = sums.withColumn("all", F.sum("tokens").over(whole)).withColumn("repeats", F.round(repeats, 9))
    deal = deal.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    deal = deal.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    wanted = (F.col("repeats") - F.col("epoch")) * F.col("all")
    deal = deal.where((F.col("repeats") >= F.col("epoch") + 1) | (F.col("before") + F.col("tokens") / 2 <= wanted))
    place = F.when(F.col("all") > 0, (F.col("epoch") * F.col("all") + F.col("before")) / (F.col("repeats") * F.col("all"))).otherwise(F.lit(0.0))
    copies = deal.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct(F.col("epoch").alias("mix_epoch"), F.least(place, F.lit(1.0)).alias("mix_place")))).alias("copies"))
    plan = stored(copies, "mix")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("mix_epoch", "mix_place"))).alias("row"), F.col(source).alias("of"), block.alias("own"))
    both = rows.join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("own") == F.col("block")))
    return both.select("row", F.explode("copies").alias("copy")).select("row.*", "copy.*")
