"""Mixing of sources by temperature.

Source shares are raised to an exponent between 0 (all sources alike) and 1 (as
they are), but no source is repeated more often than a limit.  The exponent is the
largest that reaches the wanted entropy of the mixture so limited, or the one that
comes closest.  The
weights are realised without dropping anything: the largest source is passed
once, smaller ones several times, the last pass only as far as its token budget
goes.  Every pass is a permutation of its own, and all sources are laid evenly
over the blocks of the training order, so that each block holds the mixture.

Everything is built-in column functions; only sums over sources reach the driver.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vultus.llm.native_text import uniform, words_of
from vultus.llm.scratch import Scratch

ENTROPY = 0.9
MAX_REPEATS = 4.0
BLOCK_TOKENS = 1 << 20
BUCKETS = 256


def find_exponent(shares: DataFrame, entropy: float = ENTROPY, max_repeats: float = MAX_REPEATS, steps: int = 16, passes: int = 5) -> float:
    """Exponent for the shares of ``shares.share``; each pass over them narrows it ``steps`` times.

    No source is used more than ``max_repeats`` times as often as the largest.
    ``entropy`` is the wanted part of the greatest possible entropy, that of equal weights.
    """
    low, high = 0.0, 1.0
    share = F.col("share")
    count, largest = shares.agg(F.count("*"), F.max(share)).first()
    if not count:
        return 1.0
    for _ in range(passes):
        tried = [low + (high - low) * i / steps for i in range(steps + 1)]
        weights = [share * uses_of(share, largest, t, max_repeats) for t in tried]
        sums = shares.agg(*[F.sum(x) for w in weights for x in (w, w * F.log(w))]).first()
        reached = [log(total) - logs / total for total, logs in zip(sums[::2], sums[1::2], strict=True)]
        enough = [i for i in range(steps + 1) if reached[i] >= entropy * log(count) - 1e-12]
        best = enough[-1] if enough else max(range(steps + 1), key=reached.__getitem__)
        result = tried[best]
        low, high = tried[best if enough else max(best - 1, 0)], tried[min(best + 1, steps)]
        if low == high:
            break
    return result


def uses_of(amount: Column, largest: float, exponent: float, max_repeats: float) -> Column:
    """How often a source of this size is used, if the largest is used once."""
    return F.least(F.pow(F.lit(largest) / amount, F.lit(1 - exponent)), F.lit(float(max_repeats)))


def mix(
    docs: DataFrame,
    columns: list[str] | None = None,
    text: str = "text",
    source: str = "source",
    entropy: float = ENTROPY,
    max_repeats: float = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row for every use of a document: ``row`` (the given columns), ``source, weight, pass, block, place``.

    ``weight`` is the source's part of the mixture, ``pass`` counts from 0 and
    ``place`` in [0, 1) orders the uses.  Every document is used at least once.
    Tokens are white-space separated words, one at least, so empty and null
    texts count too; documents with a null source share one; repeated rows are
    used alike; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    named = docs.select(
        F.struct(*(columns or docs.columns)).alias("row"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.col(text).alias("t"),
        F.xxhash64(*docs.columns).alias("h"),
    ).withColumn("u", uniform("h"))
    tokens = F.greatest(F.size(words_of(F.col("t"))), F.lit(1)).cast("long")
    bucket = F.floor(F.col("u") * BUCKETS)
    sums = scratch.save(named.groupBy("source", bucket.alias("bucket")).agg(F.sum(tokens).alias("tokens")))

    totals = sums.groupBy("source").agg(F.sum("tokens").alias("total"))
    largest, everything = totals.agg(F.max("total"), F.sum("total")).first()
    exponent = find_exponent(totals.select((F.col("total") / F.lit(everything or 1)).alias("share")), entropy, max_repeats)
    uses = uses_of(F.col("total"), largest or 1, exponent, max_repeats)
    totals = totals.select("source", "total", uses.alias("uses"))
    drawn = (totals.agg(F.sum(F.col("uses") * F.col("total"))).first()[0]) or 1.0
    blocks = max(1, round(drawn / block_tokens))

    # How far the last pass goes: the point of the permutation where its token budget is spent.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    budget = (F.col("uses") - F.floor("uses")) * F.col("total")
    reached = (
        sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(totals, "source")
        .groupBy("source", "total", "uses")
        .agg(F.max(F.when(F.col("before") < budget, (F.col("bucket") + F.least(F.lit(1.0), (budget - F.col("before")) / F.col("tokens"))) / BUCKETS)).alias("reached"))
    )
    plan = scratch.save(
        reached.select("source", (F.col("uses") * F.col("total") / drawn).alias("weight"), "uses", F.floor("uses").cast("int").alias("whole"), F.coalesce("reached", F.lit(0.0)).alias("reached"))
    )
    last = F.when(F.col("u") < F.col("reached"), F.col("whole")).otherwise(F.col("whole") - 1)
    used = named.select("row", "source", "h", "u").join(plan, "source").withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
    within = F.when(F.col("pass") < F.col("whole"), uniform("h", "pass")).otherwise(F.col("u"))
    place = F.least((F.col("pass") + within) / F.col("uses"), F.lit(1 - 2.0**-53))
    return used.withColumn("place", place).select("row", "source", "weight", "pass", F.floor(F.col("place") * blocks).alias("block"), "place")
