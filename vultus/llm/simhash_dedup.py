"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A document's 64-bit fingerprint holds, for every bit, the majority of that bit in
its shingles' hashes.  Documents whose fingerprints differ in few bits are near
copies.  Equal fingerprints are merged first, so what follows grows with the
number of different ones.

Pairs within a distance are found with trees of vantage points.  A tree parts
fingerprints by their Hamming distance to a vantage point: near ones inside, far
ones outside.  By the triangle inequality two fingerprints within the radius lie
on one side, or the outer one lies within the radius of the boundary; such
fingerprints are copied inside, so every pair meets in some shard.  On all 64
bits the boundary would take in too many.  The fingerprint is therefore cut in
parts with a tree each: a pair that differs in r bits differs in at most r/parts
of some part, and at that smaller radius the trees prune well.  A shard therefore
needs to find only the pairs that are that near in its tree's part: it compares the
different values of the part first, and whole fingerprints only where these are near.
It reports one link per document to the smallest of its group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.components import connected_components
from vultus.llm.scratch import Scratch
from vultus.llm.text_batches import cut_at_space, text_slices
from vultus.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
PARTS = 4
SHARD_ROWS = 4096
SAMPLE_ROWS = 16_384


def _count_bits(hashes: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """How many hashes have each of the 64 bits set; the bits of ``step`` hashes are laid out at a time."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), step):
        octets = hashes[at : at + step].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return total


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: shingles of lower-cased (A-Z) words, hashed with XXH64; no words give zero."""
    from xxhash import xxh64_intdigest

    counts, shingles, tail = np.zeros(64, np.int64), 0, []
    for part in cut_at_space(text):
        found = tail + part.lower().split()
        joined = map(b" ".join, zip(*[found[i:] for i in range(words)], strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(42)), np.uint64)
        counts += _count_bits(hashes)
        shingles += len(hashes)
        tail = found[-(words - 1) :] if words > 1 else []
    if not shingles and tail:
        counts, shingles = _count_bits(np.array([xxh64_intdigest(b" ".join(tail), 42)], np.uint64)), 1
    return int.from_bytes(np.packbits(2 * counts > shingles, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` (a long with the 64 bits) of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, words) for _, texts in text_slices(batch, "text") for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.array(found, np.uint64).view(np.int64))], names=[key, "fingerprint"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, fingerprint long")


@dataclass
class VantageTree:
    """Inner nodes as (vantage point, boundary, inside, outside); a negative child is shard ``-1 - child``."""

    nodes: list[tuple[int, int, int, int]]
    shards: int

    def shard_rows(self, values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every shard and the places of the values that belong there, those copied over a boundary included."""
        todo = [(0 if self.nodes else -1, np.arange(len(values)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                yield -1 - node, rows
                continue
            point, boundary, inside, outside = self.nodes[node]
            distance = np.bitwise_count(values[rows] ^ np.uint64(point))
            todo += [(inside, rows[distance <= boundary + radius]), (outside, rows[distance > boundary])]


def build_tree(sample: np.ndarray, rows: int, shard_rows: int = SHARD_ROWS, tries: int = 4) -> VantageTree:
    """Tree over a sample that stands for ``rows`` values, cut until shards hold about ``shard_rows``."""
    nodes: list[tuple[int, int, int, int]] = []
    random, scale, shards = np.random.default_rng(11), rows / max(len(sample), 1), 0

    def grow(values: np.ndarray) -> int:
        nonlocal shards
        if len(values) * scale > shard_rows and len(values) >= 16:
            best = None
            for point in random.choice(values, tries):
                distance = np.bitwise_count(values ^ point)
                boundary = int(np.median(distance))
                for at in (boundary - 1, boundary):
                    larger = max((distance <= at + 1).sum(), (distance > at).sum())
                    if best is None or larger < best[0]:
                        best = larger, int(point), at, distance
            larger, point, at, distance = best
            if larger < 0.9 * len(values):
                place = len(nodes)
                nodes.append((point, at, 0, 0))
                nodes[place] = point, at, grow(values[distance <= at]), grow(values[distance > at])
                return place
        shards += 1
        return -shards

    grow(sample)
    return VantageTree(nodes, shards)


def _items(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of the ranges that start at ``first``: which range it is in, and its place."""
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) + (first + size - np.cumsum(size))[owner]


def near_pairs(values: np.ndarray, part: np.ndarray, max_bits: int, radius: int, most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of values within ``max_bits`` whose parts are within ``radius``, about ``most`` comparisons at a time."""
    order = np.argsort(part, kind="stable")
    values = values[order]
    kinds, first, size = np.unique(part[order], return_index=True, return_counts=True)
    end, step = first + size, max(1, most // len(kinds))
    for at in range(0, len(kinds), step):
        one, other = np.nonzero(np.bitwise_count(kinds[at : at + step, None] ^ kinds[None, at:]) <= radius)
        one, other = one[one <= other] + at, other[one <= other] + at
        # every row of the one kind faces the rows of the other that come after it
        near, row = _items(first[one], size[one])
        start = np.maximum(first[other[near]], row + 1)
        count = end[other[near]] - start
        total = np.cumsum(count)
        cuts = [0, *np.searchsorted(total, np.arange(most, total[-1], most)) + 1, len(row)]
        for a, b in pairwise(cuts):
            owner, right = _items(start[a:b], count[a:b])
            left = row[a:b][owner]
            close = np.bitwise_count(values[left] ^ values[right]) <= max_bits
            yield order[left[close]], order[right[close]]


def link_groups(values: np.ndarray, part: np.ndarray, max_bits: int, radius: int) -> np.ndarray:
    """For every value the place of the first one in its group, linking the pairs of :func:`near_pairs`."""
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for left, right in near_pairs(values, part, max_bits, radius):
        while True:
            while (root != root[root]).any():
                root = root[root]
            apart = root[left] != root[right]
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            for i, j in np.unique(np.stack([root[left], root[right]]), axis=1).T[: len(values)].tolist():
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
    return root


def near_links(points: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Edges ``a, b`` that connect all ``points(node, fingerprint)`` within ``max_bits`` of each other."""
    scratch = Scratch(points.sparkSession, "simhash-shards")
    rows = points.count()
    sample = points.orderBy(F.xxhash64("fingerprint"), "node").limit(SAMPLE_ROWS).select("fingerprint").toPandas()
    sample = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    width, radius = -(-64 // parts), max_bits // parts
    mask = np.uint64((1 << width) - 1)
    trees = [build_tree(sample >> np.uint64(k * width) & mask, rows, shard_rows) for k in range(parts)]
    first = np.cumsum([0] + [t.shards for t in trees]).tolist()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k, tree in enumerate(trees):
                for shard, places in tree.shard_rows(values >> np.uint64(k * width) & mask, radius):
                    if len(places):
                        part = batch.take(pa.array(places))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), first[k] + shard)), *part.columns], names=["shard", "node", "fingerprint"])

    routed = scratch.save(points.select("node", "fingerprint").mapInArrow(route, "shard long, node long, fingerprint long"))

    # A shard that grew too large is compared in pairs of blocks, in tasks of their own.
    blocks = routed.groupBy("shard").agg(F.ceil(F.count("*") / (4 * shard_rows)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = routed.join(F.broadcast(blocks), "shard").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "fingerprint")

    def link(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        order = np.argsort(nodes)
        nodes = nodes[order]
        values = group.column("fingerprint").to_numpy()[order].view(np.uint64)
        k = bisect_right(first, group.column("shard")[0].as_py()) - 1
        root = link_groups(values, values >> np.uint64(k * width) & mask, max_bits, radius)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})

    return met.groupBy("shard", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Texts without words share the fingerprint zero
    and are linked like others.  A row without an id joins the group of its
    fingerprint if a row with an id has the same one, else its component is
    null.  Repeated rows share a component; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(fingerprints(docs, words))
    points = scratch.save(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")))
    roots = connected_components(near_links(points, max_bits), scratch)
    groups = scratch.save(points.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return marked.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Groups are made of fingerprints, so different texts under one id are judged
    apart.  Rows without an id come last; of rows with the same id, the hash of
    the row decides, and of equal rows one stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash-rows")
    h = F.xxhash64(*docs.columns)
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", h.alias("h")).alias("row"), "text")
    marked = scratch.save(fingerprints(keyed, words, key="row"))
    points = scratch.save(marked.groupBy("fingerprint").agg(F.min("row").alias("row")).withColumn("node", F.col("fingerprint")))
    roots = connected_components(near_links(points, max_bits), scratch)
    best = points.join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min("row").alias("row")).select("row.h")
    times = marked.groupBy("row.h").count()
    gone = scratch.save(times.join(best.withColumn("stays", F.lit(True)), "h", "left").where("stays is null or count > 1"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), h.alias("h"))
    kept = rows.join(gone.select("h"), "h", "left_anti").select("row.*")
    repeated = gone.where("stays").select("h")
    if repeated.isEmpty():
        return kept
    once = rows.join(repeated, "h", "left_semi").groupBy("h").agg(F.first("row").alias("row"))
    return kept.unionByName(once.select("row.*"))
