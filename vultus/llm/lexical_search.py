"""Ranked search for many word queries at once, over a grid of terms and documents.

Every document is a column and every term that some query uses a row; a cell holds
what the term adds to the document's score.  Documents are dealt to shards, and each
shard keeps its grid as a quadtree in which every cell knows the greatest value in
it (a K2-treap); empty cells are not stored.  A query follows the paths of its terms'
rows down the tree together.  Their maxima bound the score of any document in a
range, so ranges are opened from the best bound down, until no range left could
still place a document among the best.  The shorter side of the grid is stretched,
so that cells soon hold a single term and bounds get tight.

Scores are whole numbers: a term's weight, from how rare it is, times how much of
the document it makes up, with diminishing returns and long documents discounted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch
from vultus.llm.text_batches import cut_at_space, text_slices
from vultus.session import ship_package

SHARD_CELLS = 2_000_000
SHARD_DOCUMENTS = 1 << 17
QUERY_BYTES = 8 << 20
LEAF_DOCUMENTS = 256

# ASCII letters, lower-cased, and digits stay, as does all beyond ASCII; the rest parts terms.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text in order, in lists of bounded size."""
    for part in cut_at_space(text.translate(FOLDED)):
        yield part.split()


def _interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Numbers whose bits alternate between those of a row and of a column."""
    code = np.zeros(len(rows), np.int64)
    for part, shift in ((rows, 1), (columns, 0)):
        part = part.astype(np.int64)
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            part = (part | part << step) & mask
        code |= part << shift
    return code


class Grid:
    """Quadtree over (term, document) cells that keeps the greatest value of every cell.

    ``children[d]`` holds, for each cell at depth ``d``, the places of its four
    quarters at the next depth; the last place of a depth stands for all empty cells.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, values: np.ndarray, n_terms: int, n_documents: int):
        self.depth = max(n_terms - 1, n_documents - 1, 1).bit_length()
        self.stretch = self.depth - max(n_terms - 1, 0).bit_length()
        code = _interleaved(terms << self.stretch, documents)
        order = np.argsort(code)
        code, peak = code[order], values[order]
        self.peaks, self.children = [np.append(peak, 0)], []
        for _ in range(self.depth):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2)[: len(code)])
            above = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
            child = np.full((len(first) + 1, 4), len(code), np.int32)
            child[above, code & 3] = np.arange(len(code))
            peak = np.maximum.reduceat(peak, first) if len(first) else peak
            code = code[first] >> 2
            self.peaks.append(np.append(peak, 0))
            self.children.append(child)
        self.peaks.reverse()
        self.children.reverse()

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the greatest sums of ``times`` x value over ``terms``, and these sums; the smaller document wins a tie."""
        paths = terms << self.stretch
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, last = 0, -1  # the k-th best score and its document

        def halves(depth: int, starts: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Both halves of document ranges, with their terms' cells and bounds, unless no document in them can be among the best."""
            side = 2 * (paths >> (self.depth - 1 - depth) & 1)
            cells = np.stack([self.children[depth][cells, side], self.children[depth][cells, side + 1]], axis=1).reshape(-1, len(terms))
            starts = (starts[:, None] + np.array([0, 1 << (self.depth - 1 - depth)])).ravel()
            bounds = self.peaks[depth + 1][cells] @ times
            kept = (bounds > least) | ((bounds == least) & (starts < last))
            return starts[kept], cells[kept], bounds[kept]

        root = np.zeros(len(terms), np.int64)
        ranges = [(-int(self.peaks[0][root] @ times), 0, 0, root)]
        while ranges:
            bound, start, depth, cells = heappop(ranges)
            if -bound < least or (-bound == least and start >= last):
                continue
            starts, cells = np.array([start]), cells[None]
            if 1 << (self.depth - depth) > LEAF_DOCUMENTS:
                for a, c, b in zip(*halves(depth, starts, cells), strict=True):
                    heappush(ranges, (-int(b), int(a), depth + 1, c))
                continue
            bounds = np.array([-bound])
            for at in range(depth, self.depth):
                starts, cells, bounds = halves(at, starts, cells)
            found, scores = np.append(found, starts), np.append(scores, bounds)
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            if len(found) == k:
                least, last = int(scores[-1]), int(found[-1])
        return found, scores


def _queries(items: DataFrame) -> dict:
    """Terms of every item with their numbers of times; equal rows count once."""
    out: dict = {}
    for item, text in items.distinct().collect():
        counts = out.setdefault(item, Counter())
        for terms in terms_of(text.encode()):
            counts.update(terms)
    return out


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents of every item, as far as they score above 0.

    ``items`` has ``item_id, text``.  Equal scores are ranked by document id.  Items
    are searched for in blocks of ``QUERY_BYTES``, so that their terms stay small
    enough for every worker.  Null texts have no terms; an item without terms finds
    nothing; texts under one item id make one query.  Rows without a document id
    count for the weights but are not returned; rows that share an id are ranked
    one by one.  Empty tables give no rows.
    """
    ship_package(docs.sparkSession)
    asked = items.select(F.col("item_id"), F.col("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // QUERY_BYTES))
    found = [_search(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k, key, text) for b in range(blocks)]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _search(docs: DataFrame, items: DataFrame, k: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    queries = _queries(items)
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = numbers.get
        for batch in batches:
            size, terms, times = [], [], []
            for _, texts in text_slices(batch, "text"):
                for one in texts:
                    n, counts = 0, Counter()
                    for part in terms_of(one):
                        n += len(part)
                        counts.update(map(get, part))
                    counts.pop(None, None)
                    size.append(n)
                    terms.append(list(counts))
                    times.append(list(counts.values()))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(terms, kind), pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    held = Scratch(spark, "lexical-search").save(rows.mapInArrow(count, "id long, n long, terms array<int>, times array<long>").where("n > 0"))
    n_docs, n_terms, cells = held.agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    frequency = np.zeros(len(numbers), np.int64)
    for term, times in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term of the block's items
        frequency[term] = times
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    row = np.empty(len(numbers), np.int64)  # rows with like values lie together, so that maxima tell more
    row[np.argsort(weight, kind="stable")] = np.arange(len(numbers))
    asked = [(item, row[[numbers[t] for t in counts]], np.array(list(counts.values()), np.int64)) for item, counts in queries.items() if counts]
    item_type = items.schema["item_id"].dataType
    shards = max(-(-(cells or 0) // SHARD_CELLS), -(-n_docs // SHARD_DOCUMENTS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_docs // 2048)), 1)

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("id").combine_chunks()
        ids, n = group["id"].to_numpy(), group["n"].to_numpy()
        lists = group["terms"].combine_chunks()
        term, times = lists.flatten().to_numpy(), group["times"].combine_chunks().flatten().to_numpy()
        column = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        discount = 75 + 25 * n * n_docs // n_terms
        value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * discount[column]))
        grid = Grid(row[term], column, value, len(numbers), len(ids))
        out: list[list] = [[], [], []]
        for number, (_, terms, repeats) in enumerate(asked):
            found, scores = grid.best(terms, repeats, k)
            for values, new in zip(out, (np.full(len(found), number), ids[found], scores), strict=True):
                values.append(new)
        return pa.table({name: np.concatenate(x or [np.zeros(0, np.int64)]).astype(np.int64) for name, x in zip(("item", "doc_id", "score"), out, strict=True)})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    best = held.where("id is not null and size(terms) > 0").groupBy(shard).applyInArrow(search, "item long, doc_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _, _) in enumerate(asked)], f"item long, item_id {item_type.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
