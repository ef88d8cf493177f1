"""Quality rules judged per document and per host.

Every document is measured and checked against simple rules.  Failures are then
counted by host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so that a host with few documents is not
condemned by one or two.  On a host whose shrunk rate is above nearly all of the
prior, or above a half, a document that breaks any rule goes; elsewhere only the hard rules decide.  A document without
a failure is always kept.

Everything is built-in column functions; rows are shuffled only as per-host sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vultus.llm.native_text import WHITE_SPACE, words_of
from vultus.llm.scratch import Scratch

WINDOW = 5
BAD_HOST_RATE = 0.5
USUAL_HOSTS = 0.99
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, columns: list[str], text: str, host: str) -> DataFrame:
    """``row`` (the given columns), ``host`` and the measures of every document; a null text has none of anything."""
    content = F.coalesce(F.col(text), F.lit(""))
    step = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), content.alias("t"), words_of(F.col(text)).alias("words"))
    lines = F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    step = step.select(
        "row",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("words") > WINDOW, windows).alias("windows"),
    )
    # Only texts with a repeated window are looked at more closely: their
    # windows in order of content, then the places of those with a neighbour alike.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select(
        *[c for c in step.columns if c not in ("lines", "windows")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"),
    )
    alike = lambda x, j: (F.get("placed", j - 1)["h"] == x["h"]) | (F.get("placed", j + 1)["h"] == x["h"])
    step = step.withColumn("places", F.sort_array(F.transform(F.filter("placed", lambda x, j: F.coalesce(alike(x, j), F.lit(False))), lambda x: x["i"]))).drop("placed")
    covered = F.transform("places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("places", j + 1) - p, F.lit(WINDOW))).cast("long"))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))
    return step.select("row", "host", *MEASURES[:-1], repeated.alias("n_repeat_words"))


def _rules() -> tuple[Column, Column, Column]:
    """Base rules, all hard rules, all rules."""
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    hard = base | (5 * F.col("n_symbols") > F.col("n_words"))
    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    soft = (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")) | (mean_length < 2) | (mean_length > 20)
    return base, hard, hard | soft


def beta_quantile(mean: float, strength: float, part: float) -> float:
    """Value that ``part`` of a beta distribution lies below, to four digits."""
    x = (np.arange(10000) + 0.5) / 10000
    density = (mean * strength - 1) * np.log(x) + ((1 - mean) * strength - 1) * np.log1p(-x)
    below = np.cumsum(np.exp(density - density.max()))
    return float(x[np.searchsorted(below, part * below[-1])])


def judge(docs: DataFrame, columns: list[str] | None = None, text: str = "text", host: str = "source", bad_host_rate: float = BAD_HOST_RATE) -> DataFrame:
    """``row, host``, the measures, ``base_failed``, ``host_rate`` and ``kept`` of every document.

    ``row`` holds the given columns (all by default), so no name can clash.
    Null and empty texts fail for want of words; documents with a null host
    share one; repeated rows are judged alike; an empty table gives no rows.  A host is bad above
    ``bad_host_rate`` or above what the prior expects of ``USUAL_HOSTS``.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    base, hard, any_rule = _rules()
    judged = measure(docs, columns or docs.columns, text, host).withColumns({"base_failed": base, "hard_failed": hard, "failed": any_rule})
    judged = scratch.save(judged)
    hosts = scratch.save(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k")))

    # Moments of the hosts' rates give the beta prior; without spread it is as strong as allowed.
    rate = F.col("k") / F.col("n")
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = min(max(found["mean"] or 0.0, 1e-3), 1 - 1e-3), found["spread"] or 0.0
    strength = min(max(mean * (1 - mean) / max(spread, 1e-6) - 1, 2.0), 1000.0)
    rates = hosts.select("host", ((F.col("k") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    limit = min(bad_host_rate, beta_quantile(mean, strength, USUAL_HOSTS))
    kept = ~F.col("hard_failed") & ~(F.col("failed") & (F.col("host_rate") > limit))
    return judged.join(rates, "host").withColumn("kept", kept).drop("hard_failed", "failed")
