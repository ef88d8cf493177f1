"""Best-fit packing of tokenised documents into fixed-length training sequences.

Lengths are whole numbers up to the sequence capacity, so how documents share
sequences depends only on how many pieces there are of each length.  Spark
counts the pieces by length, the driver plans on those counts (at most one
number per length, whatever the corpus holds), and every piece finds its place
from its length and its number among the pieces of that length.

The plan matches large items first: pieces above a third of the capacity go at
most two to a sequence, each with the longest partner that still fits, which is
optimal for them.  Smaller pieces then go, longest first, where the least room
remains that holds them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch
from vultus.llm.text_batches import text_slices
from vultus.llm.tokens import encoder
from vultus.session import ship_package


class _Room:
    """Open sequences by the room left in them, as runs of consecutive sequence numbers."""

    def __init__(self):
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []

    def add(self, room: int, first: int, count: int) -> None:
        if room <= 0 or count <= 0:
            return
        if room not in self.runs:
            self.runs[room] = []
            insort(self.rooms, room)
        self.runs[room].append((first, count))

    def take(self, least: int) -> tuple[int, int, int] | None:
        """The run with the least room of at least ``least``."""
        at = bisect_left(self.rooms, least)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.rooms[at]
        return room, first, count


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Placement rules for ``counts`` pieces of each length.

    One row per rule: length, number of its first piece, first sequence, pieces
    per sequence, offset of the first piece.  Pieces of a length are numbered
    from 0; a rule holds until the next rule of the same length.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    placed = dict.fromkeys(left, 0)
    rules: list[tuple[int, int, int, int, int]] = []
    room, sequences = _Room(), 0

    def put(length: int, count: int, first: int, each: int, offset: int) -> None:
        rules.append((length, placed[length], first, each, offset))
        placed[length] += count
        left[length] -= count

    large = sorted(n for n in left if 3 * n > capacity)
    open_large = list(large)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(open_large, capacity - length + 1) - 1
            while at >= 0 and not left[open_large[at]]:
                del open_large[at]
                at -= 1
            partner = open_large[at] if at >= 0 else None
            if partner is None or (partner == length and left[length] == 1):
                partner = next((n for n in reversed(open_large[: max(at, 0)]) if left[n]), None)
            if partner is None:
                n = left[length]
                put(length, n, sequences, 1, 0)
                room.add(capacity - length, sequences, n)
            elif partner == length:
                n = left[length] // 2
                put(length, 2 * n, sequences, 2, 0)
                room.add(capacity - 2 * length, sequences, n)
            else:
                n = min(left[length], left[partner])
                put(length, n, sequences, 1, 0)
                put(partner, n, sequences, 1, length)
                room.add(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            found = room.take(length)
            if found is None:
                found = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += found[2]
            gap, first, count = found
            each = min(gap // length, left[length])
            used = min(count, left[length] // each)
            put(length, used * each, first, each, capacity - gap)
            room.add(gap - each * length, first, used)
            room.add(gap, first + used, count - used)
    return np.array(sorted(rules), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str, key: str, keep_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every row, each row's ids closed by ``end_id``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = encoder(tokenizer), 0
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                row, piece, length, crc, data = [], [], [], [], []
                for i, ids in enumerate(model.encode(texts), start=first):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), width)):
                        part = ids[at : at + width]
                        row.append(i)
                        piece.append(k)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                        if keep_ids:
                            data.append(part)
                out = {
                    key: batch.column("key").take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(np.array(piece, dtype=np.int64) * capacity),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "_number": pa.array(range(number, number + len(row)), pa.int64()),
                }
                if keep_ids:
                    out["ids"] = pa.array(data, pa.binary())
                number += len(row)
                yield pa.RecordBatch.from_pydict(out)

    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, _number long"
    return rows.mapInArrow(cut, schema + (", ids binary" if keep_ids else ""))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    text: str = "text",
    key: str = "doc_id",
    keep_ids: bool = False,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key, piece, start, length, ids_crc32,
    sequence_id, offset`` and, with ``keep_ids``, the piece's little-endian
    32-bit token ids.  Only documents above the capacity are cut.  A null or
    empty text is the end token alone; rows with a null or repeated key are
    packed like any other; an empty table gives no rows.  Columns other than
    ``key`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    pieces = Scratch(spark, "packing").save(token_pieces(docs, tokenizer, capacity, end_id, text, key, keep_ids))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row per length, capacity at most
    rules = plan_packing(counts, capacity)

    # Number the pieces of each length: in chunks of bounded size, so that one
    # very common length is spread over many tasks.
    chunk = max(256, isqrt(sum(counts.values())))
    chunks = F.create_map(*[F.lit(x) for n, c in counts.items() if c > chunk for x in (n, -(-c // chunk))] or [F.lit(0), F.lit(1)])
    chunked = pieces.withColumn("_chunk", F.pmod(F.xxhash64("_number", "ids_crc32"), F.coalesce(F.try_element_at(chunks, F.col("length").cast("int")), F.lit(1))))
    same = Window.partitionBy("length", "_chunk")
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunked.groupBy("length", "_chunk").count()
    starts = sizes.select("length", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = (
        chunked.withColumn("_rank", F.row_number().over(same.orderBy("_number", key, "piece", "ids_crc32")) - 1)
        .join(starts, ["length", "_chunk"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    columns = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = rules[:, 0] << 44 | rules[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            rule = rules[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            sequence, within = np.divmod(rank - rule[:, 1], rule[:, 3])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [pa.array(rule[:, 2] + sequence), pa.array(rule[:, 4] + within * length)],
                names=[*columns, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return numbered.select(*columns, "_rank").mapInArrow(place, schema + ", sequence_id long, offset long")
