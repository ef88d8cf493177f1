"""How much of each source's text another source held earlier.

When sources are bought, crawled or weighted, it matters what each adds to the
corpus.  A byte is held earlier if it lies in a string of some length that also
occurs in a document with a smaller id and another source.

Equal strings meet as they do when repeated passages are removed.  There it is
enough to know that some smaller id holds a string.  Here a document must ignore
its own source, so every place learns the smallest id that holds its string in
another source.  Equal stretches of one source and block share that answer and
are sent once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch
from vultus.llm.substring_dedup import FULL_LABEL, Block, Text, _joined, covered, first_of, same_bytes, shared_stretches, text_blocks

NOWHERE = np.iinfo(np.int64).max


def equal_strings(text: Text, place: np.ndarray, match: int) -> np.ndarray:
    """For every place, the number of one whose ``match`` bytes are the same; equal strings get the same number."""
    hashes = text.hashes(place, place + match)
    out, left = np.zeros(len(place), np.int64), np.arange(len(place))
    while len(left):  # once more only for different strings with one hash
        first = left[first_of(hashes[left], left)]
        same = same_bytes(text, place[left], place[first], match)
        out[left[same]], left = first[same], left[~same]
    return out


def earliest_elsewhere(data: bytes, start: np.ndarray, count: np.ndarray, ids: np.ndarray, sources: np.ndarray, match: int) -> np.ndarray:
    """Of ``count`` places from each ``start``, in order, the smallest id of another source with the same ``match`` bytes."""
    place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner, source = np.repeat(ids, count), np.repeat(sources, count)
    first = first_of(equal_strings(Text(data), place, match), owner)
    apart = source != source[first]
    # The source that holds the string first looks for the first one after it.
    second = np.full(len(place), NOWHERE)
    np.minimum.at(second, first[apart], owner[apart])
    return np.where(apart, owner[first], second[first])


def held_of_texts(block: Block, earliest: np.ndarray, match: int) -> list[int]:
    """Bytes held earlier of every text, from the smallest id elsewhere for each place of the block.

    Texts are judged one by one, since numbers for all places at once take many times the block's size.
    """
    start, held = np.cumsum(block.count) - block.count, []
    edges = np.searchsorted(block.owner, np.arange(len(block.texts) + 1)).tolist()
    for own, a, b in zip(block.ids, edges, edges[1:], strict=False):
        count = block.count[a:b]
        place = np.repeat(start[block.first[a:b]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        begin, end = covered(earliest[place] < own, match)
        held.append(int((end - begin).sum()))
    return held


def held_elsewhere(docs: DataFrame, min_bytes: int = 50, key: str = "doc_id", text: str = "text", source: str = "source", full_label: int = FULL_LABEL) -> DataFrame:
    """``source, n_bytes, held_bytes, share`` of every source.

    ``share`` is the part of a source's bytes that an earlier document of another
    source holds, null for a source without text.  Documents without a source
    form one of their own.  A null text has no bytes.  A null id counts as larger
    than any other.  An empty table gives no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    scratch = Scratch(docs.sparkSession, "corpus-overlap")
    numbers = scratch.save(docs.select(F.col(source).alias("name")).distinct().withColumn("source", F.monotonically_increasing_id()))
    wanted = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("own"))
    wanted = wanted.join(numbers, F.col("own").eqNullSafe(F.col("name"))).select("key", "text", "source")
    rows, buckets = text_blocks(wanted, "key", "text", "source")

    def judge(group: pa.Table) -> pa.Table:
        """For every place of every stretch the smallest id that holds its string in another source."""
        count = _joined(group["count"], np.int32).astype(np.int64)
        length = count + min_bytes - 1
        data = b"".join(group["data"].to_pylist())
        found = earliest_elsewhere(data, np.cumsum(length) - length, count, _joined(group["id"], np.int64), _joined(group["source"], np.int64), min_bytes)
        own = np.array([len(x) // 4 for x in group["number"].to_pylist()])
        ends = np.cumsum(np.append(0, count))[np.cumsum(own)]
        earliest = pa.array([x.tobytes() for x in np.split(found, ends[:-1])], pa.binary())
        return pa.table({"block": group["block"], "number": group["number"], "earliest": earliest, "full": group["full"]})

    def measure(group: pa.Table, judged: pa.Table) -> pa.Table:
        """Bytes of a block's texts and how many of them are held earlier, by source."""
        names = ("source", "n_bytes", "held_bytes")
        if not len(group):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        block = Block.of(group, buckets, _joined(judged["full"], np.uint64), min_bytes)
        start = np.cumsum(block.count) - block.count
        earliest = np.full(int(block.count.sum()), NOWHERE)
        for number, ids in zip(judged["number"], judged["earliest"], strict=True):
            at = np.frombuffer(number.as_buffer(), np.int32)
            count = block.count[at]
            earliest[np.repeat(start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())] = np.frombuffer(ids.as_buffer(), np.int64)
        sizes = [len(t) for t in block.texts], held_of_texts(block, earliest, min_bytes)
        return pa.table(dict(zip(names, (block.rows["source"], *sizes), strict=True)))

    judged = shared_stretches(rows, buckets, min_bytes, full_label).groupBy("bucket").applyInArrow(judge, "block long, number binary, earliest binary, full binary")
    measured = rows.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(measure, "source long, n_bytes long, held_bytes long")
    sums = measured.groupBy("source").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("held_bytes").alias("held_bytes"))
    share = F.when(F.col("n_bytes") > 0, F.col("held_bytes") / F.col("n_bytes"))
    return numbers.join(sums, "source").select(F.col("name").alias("source"), "n_bytes", "held_bytes", share.alias("share"))
