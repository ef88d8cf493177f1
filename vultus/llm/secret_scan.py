"""Secrets in texts: known forms, and strings that pass for random.

Assignments to password-like names, access keys and long hexadecimal runs are
found by pattern.  Any other long run of letters and digits goes through a
battery of tests against the hypothesis that it is random in its encoding, the
smallest alphabet that holds it (base 16, 32, 36 or 64): chi-squared uniformity
over the alphabet, the number of runs above and below its middle, the correlation
of neighbours and, for letters of one case, the share of those frequent in words.
Ordinary long strings fail these tests.  How small a p-value must be to count as
failing is set for each encoding and length band by false-discovery control over
the whole corpus, since short strings give weak evidence.  What does not fail is
reported as a secret.

Everything is built-in column functions; only a histogram of p-values, whose size
is fixed, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (ASSIGN, "AKIA[A-Z0-9]{14,}", "[0-9a-f]{16,}", "[A-Za-z0-9+/_-]{20,}")
ASSIGNED_LENGTH = 12
FALSE_DISCOVERIES = 0.05
LENGTH_BANDS = (32, 48, 80)
CHUNK = 256
REDACTED = "[REDACTED]"

BASE16 = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

FREQUENT = "ETAOINSR"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _total(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + of(x))


def randomness(value: Column) -> Column:
    """``struct<size, p>``: alphabet size of the inferred encoding and the battery's p-value for "is random"."""
    single = value.rlike("^([a-z0-9]+|[A-Z0-9]+)$")
    plain = F.when(single, F.upper(value)).otherwise(F.translate(value, "-_", "+/"))
    alphabet = F.when(~single, BASE64).when(plain.rlike("^[0-9A-F]+$"), BASE16).when(plain.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE36)

    def tests(codes: Column, letters: Column) -> Column:
        size = F.length(letters)
        n, k = F.size(codes).cast("double"), size.cast("double")
        same = _total(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
        uniform = (k / n * same - n - (k - 1)) / F.sqrt(2 * (k - 1))
        index = F.sequence(F.lit(1), F.size(codes) - 1)
        high = _total(codes, lambda c: (c >= k / 2).cast("double"))
        runs = 1 + _total(index, lambda i: ((F.get(codes, i) >= k / 2) != (F.get(codes, i - 1) >= k / 2)).cast("double"))
        expected = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-3)))
        mean = (k - 1) / 2
        product = _total(index, lambda i: (F.get(codes, i) - mean) * (F.get(codes, i - 1) - mean))
        serial = product / ((k * k - 1) / 12) / F.sqrt(n - 1)
        share = (size - F.length(F.translate(letters, FREQUENT, ""))) / k
        wordlike = (n - F.length(F.translate(plain, FREQUENT, "")) - n * share) / F.sqrt(n * share * (1 - share))
        one_case = size < len(BASE64)
        least = F.least(_tail(uniform), F.when(one_case, _tail(wordlike)), 2 * _tail(F.abs((runs - expected) / spread)), 2 * _tail(F.abs(serial)))
        return F.struct(size.alias("size"), F.least(F.when(one_case, 4).otherwise(3) * least, F.lit(1.0)).alias("p"))

    codes = lambda letters: F.transform(F.split(plain, ""), lambda c: F.position(c, letters) - 1)
    return _let(alphabet, lambda letters: _let(codes(letters), lambda found: tests(found, letters)))


def _with_spans(df: DataFrame) -> DataFrame:
    """Add ``spans_0`` to ``spans_3``: start, end and text of every match of each pattern in column ``t``.

    A text is split at its matches, so a match ends where all parts and matches
    up to it end.  These sums are taken in chunks, to stay fast with many matches.
    """
    every = range(len(PATTERNS))
    df = df.withColumns({f"found_{k}": F.regexp_extract_all("t", F.lit(PATTERNS[k]), F.lit(0)) for k in every})
    df = df.withColumn("assigned", F.when(F.size("found_0") > 0, F.regexp_extract_all("t", F.lit(ASSIGN), F.lit(2))))
    df = df.withColumns({f"parts_{k}": F.when(F.size(f"found_{k}") > 0, F.split("t", PATTERNS[k])) for k in every})

    def step(k: int) -> Column:
        ends = F.transform(f"found_{k}", lambda m, i: F.length(F.get(f"parts_{k}", i)) + F.length(m))
        return F.when(F.size(f"parts_{k}") > 0, ends)

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, x: a + x)

    def base(k: int) -> Column:
        chunks = F.sequence(F.lit(0), F.floor((F.size(f"step_{k}") - 1) / CHUNK).cast("int"))
        return F.when(F.size(f"step_{k}") > 0, F.transform(chunks, lambda c: total(F.slice(f"step_{k}", F.lit(1), c * CHUNK))))

    def span(k: int) -> Column:
        def one(match: Column, i: Column) -> Column:
            chunk = F.floor(i / CHUNK).cast("int")
            end = F.get(f"base_{k}", chunk) + total(F.slice(f"step_{k}", chunk * CHUNK + 1, i - chunk * CHUNK + 1))
            long_enough = F.length(F.get("assigned", i)) >= ASSIGNED_LENGTH if k == 0 else F.lit(True)
            return F.struct((end - F.length(match)).alias("start"), F.lit(k).alias("kind"), end.alias("end"), match.alias("value"), long_enough.alias("ok"))

        return F.when(F.size(f"base_{k}") > 0, F.filter(F.transform(f"found_{k}", one), lambda s: s["ok"]))

    for name, column in (("step", step), ("base", base), ("spans", span)):
        df = df.withColumns({f"{name}_{k}": column(k) for k in every})
    return df.drop("assigned", *[f"{c}_{k}" for c in ("found", "parts", "step", "base") for k in every])


def _failing_p(histogram: list, level: float) -> dict[str, float]:
    """Greatest p-value that counts as failing, by group, from (group, tenths of minus log10 p, count); Benjamini-Hochberg."""
    groups: dict[str, list[tuple[int, int]]] = {}
    for group, tenths, count in histogram:
        groups.setdefault(group, []).append((tenths, count))
    limits = {}
    for group, bins in groups.items():
        total, seen, limit = sum(c for _, c in bins), 0, -1.0
        for tenths, count in sorted(bins, reverse=True):
            seen += count
            if 10 ** (-tenths / 10) <= level * seen / total:
                limit = 10 ** (-tenths / 10)
        limits[group] = limit
    return limits


def _chunk_ends(spans: str) -> Column:
    """Where each chunk of spans that don't overlap ends; none if there are no spans."""
    chunks = F.sequence(F.lit(1), F.ceil(F.size(spans) / CHUNK).cast("int"))
    return F.when(F.size(spans) > 0, F.transform(chunks, lambda c: F.get(spans, F.least(c * CHUNK, F.size(spans)) - 1)["end"]))


def _meets(s: Column, k: int) -> Column:
    """Whether a span overlaps one of ``spans_k``; the first that ends behind its start decides, so one chunk is searched."""
    chunk = F.size(F.filter(f"ends_{k}", lambda end: end <= s["start"]))
    near = F.slice(f"spans_{k}", chunk * CHUNK + 1, F.lit(CHUNK))
    return F.when(F.size(f"ends_{k}") > 0, F.exists(near, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).otherwise(False)


def find_secrets(docs: DataFrame, columns: list[str] | None = None, text: str = "text", level: float = FALSE_DISCOVERIES) -> DataFrame:
    """``row`` (the given columns, all by default) and ``spans`` of every document.

    ``spans`` is an array of ``struct<start, kind, end>`` in order, in code
    points with the end exclusive; ``kind`` is a place in ``KINDS``.  A null text
    has none; repeated rows are scanned alike; an empty table gives no rows.
    """
    content = docs.select(F.struct(*(columns or docs.columns)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    found = _with_spans(content).drop("t")
    bare = lambda spans: F.transform(F.coalesce(spans, F.array()), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    found = found.withColumn("known", F.concat(*[bare(F.col(f"spans_{k}")) for k in range(3)]))
    found = found.withColumns({f"ends_{k}": _chunk_ends(f"spans_{k}") for k in range(3)})
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~(_meets(s, 0) | _meets(s, 1) | _meets(s, 2))
    tested = F.transform(
        F.filter("spans_3", mixed),
        lambda s: _let(
            randomness(s["value"]),
            lambda r: F.struct(
                s["start"].alias("start"),
                s["kind"].alias("kind"),
                s["end"].alias("end"),
                F.concat_ws("-", r["size"], sum((F.length(s["value"]) >= b).cast("int") for b in LENGTH_BANDS)).alias("group"),
                F.floor(-10 * F.log10(r["p"]) + 1e-9).cast("int").alias("tenths"),
            ),
        ),
    )
    found = Scratch(docs.sparkSession, "secret-scan").save(found.select("row", "known", tested.alias("tested")))
    histogram = found.select(F.explode("tested").alias("s")).groupBy("s.group", "s.tenths").count().collect()
    limits = _failing_p(histogram, level)
    known_limits = F.create_map(*[F.lit(x) for g, p in (limits or {"": -1.0}).items() for x in (g, p)])
    random = F.filter("tested", lambda s: F.pow(F.lit(10.0), -s["tenths"] / 10.0) > F.element_at(known_limits, s["group"]) * (1 + 1e-9))
    return found.select("row", F.sort_array(F.concat("known", bare(random))).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _greatest_end(spans: Column, count: Column) -> Column:
    return F.aggregate(F.slice(spans, F.lit(1), count), F.lit(0), lambda a, s: F.greatest(a, s["end"]))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by a mark; ``spans`` are in order.

    The text is cut in an encoding of fixed width and joined once, and how far the
    spans before one reach is taken in chunks, so the time grows with the text and
    not with the square of its secrets.
    """
    mark, width = F.unhex(F.lit("0000FEFF")), 4  # decoding drops one byte-order mark
    chunks = F.sequence(F.lit(0), F.floor(F.size(spans) / CHUNK).cast("int"))

    def cut(data: Column, reached: Column) -> Column:
        piece = lambda start, end: F.decode(F.concat(mark, F.substring(data, start * width + 1, (end - start) * width)), "UTF-32")

        def before(s: Column, i: Column) -> Column:
            chunk = F.floor(i / CHUNK).cast("int")
            near = F.aggregate(F.slice(spans, chunk * CHUNK + 1, i - chunk * CHUNK), F.lit(0), lambda a, x: F.greatest(a, x["end"]))
            return _let(F.greatest(F.get(reached, chunk), near), lambda done: F.when(s["start"] >= done, piece(done, s["start"])))

        last = piece(_greatest_end(spans, F.size(spans)), F.floor(F.octet_length(data) / width).cast("int"))
        return F.array_join(F.concat(F.filter(F.transform(spans, before), lambda x: x.isNotNull()), F.array(last)), REDACTED)

    reached = F.transform(chunks, lambda c: _greatest_end(spans, c * CHUNK))
    return F.when(F.size(spans) > 0, _let(F.encode(text, "UTF-32"), lambda data: _let(reached, lambda ends: cut(data, ends)))).otherwise(text)
