"""Exact removal of long passages that an earlier document holds already.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id.  Such strings are found by sorting the places where they may
start by the hash of what follows, with hashes taken from prefix sums of a
polynomial, and checking the bytes of those that sort together.

Sorting every place of the corpus would move many times its size.  So each place
is first labelled with the smallest hash of the 16-byte strings in its 50 bytes.
Equal strings have equal labels, and neighbouring places mostly share one.  Only
places whose label occurs in several documents can matter, and they meet in the
bucket of their label.  Within a block of documents, equal stretches are sent
once, for the smallest id, so that a passage in very many documents stays small.

A frequent 16-byte string in differing surroundings gives one label to ever more
different stretches.  So the places of each label are counted first, and those of
a full label meet one by one, in the bucket of the hash of their 50 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.text_features import BASE, INVERSE, _powers, mixed
from vultus.session import ship_package

MATCH = 50
LABEL = 16
BLOCK_BYTES = 8 << 20
PIECE = (2 << 20) - 4096
FULL_LABEL = 1 << 20


class Text:
    """Bytes with prefix hashes, so that the hash of any stretch takes one subtraction."""

    def __init__(self, data: bytes):
        self.codes = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.codes + np.uint64(1)) * _powers(BASE, len(data)), out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _powers(INVERSE, len(self.sums))[start])

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes at every place."""
        return mixed((self.sums[size:] - self.sums[:-size]) * _powers(INVERSE, len(self.sums))[: len(self.sums) - size])


def labels(text: Text, match: int = MATCH) -> np.ndarray:
    """Label of every place with ``match`` bytes after it: the least hash of the ``LABEL``-byte strings within."""
    size = min(LABEL, match)
    least, width, wanted = text.rolling(size), 1, match - size + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])


def stretches(texts: list[bytes], match: int = MATCH) -> Iterator[tuple[Text, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of places with one label, in pieces of bounded size.

    Yields the piece's bytes and, for each run: number of the text, first place
    in the piece, number of places, label, and first place in the text.
    """
    parts = [(i, at, t[at : at + PIECE + match - 1]) for i, t in enumerate(texts) for at in range(0, max(len(t) - match + 1, 0), PIECE)]
    at = 0
    while at < len(parts):
        stop, size = at, 0
        while stop < len(parts) and (stop == at or size + len(parts[stop][2]) <= PIECE):
            size += len(parts[stop][2])
            stop += 1
        text = Text(b"".join(p for _, _, p in parts[at:stop]))
        lengths = np.array([len(p) for _, _, p in parts[at:stop]])
        first = np.cumsum(lengths) - lengths
        label = labels(text, match)
        new = np.append(True, label[1:] != label[:-1])
        new[first] = True
        ends = first + lengths - match + 1  # no place later in a part has enough bytes after it
        new[ends[ends < len(new)]] = True
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, len(label)))
        part = np.searchsorted(first, start, side="right") - 1
        valid = start < ends[part]
        start, count, part = start[valid], count[valid], part[valid]
        owner = np.array([i for i, _, _ in parts[at:stop]])[part]
        offset = np.array([o for _, o, _ in parts[at:stop]])[part]
        yield text, owner, start, count, label[start], start - first[part] + offset
        at = stop


def single_places(chosen: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the run and place within it, for every place of the chosen runs and the first place of the others."""
    times = np.where(chosen, count, 1)
    run = np.repeat(np.arange(len(count)), times)
    return run, np.arange(len(run)) - (np.cumsum(times) - times)[run]


def first_of(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every element the place of the one with the same key that is least in ``order``."""
    by = np.lexsort((order, keys))
    new = np.append(True, keys[by][1:] != keys[by][:-1])[: len(by)]
    out = np.empty(len(by), np.int64)
    out[by] = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def same_bytes(text: Text, a: np.ndarray, b: np.ndarray, match: int = MATCH) -> np.ndarray:
    """Whether the ``match`` bytes from each place of ``a`` equal those from the place of ``b``."""
    width = min(8, match)
    words = np.lib.stride_tricks.sliding_window_view(text.codes, width) if len(a) else None
    same = np.ones(len(a), bool)
    for at in (*range(0, match - width, width), match - width) if len(a) else ():
        same &= (words[a + at] == words[b + at]).all(axis=1)
    return same


def covered(repeated: np.ndarray, match: int = MATCH) -> tuple[np.ndarray, np.ndarray]:
    """First and last bounds of the runs of bytes that lie in a string of ``match`` bytes from a repeated place of a text."""
    edges = np.diff(np.concatenate(([0], repeated.view(np.int8), [0])))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + match - 1
    if not len(begin):
        return begin, end
    apart = np.flatnonzero(begin[1:] > end[:-1])
    return begin[np.append(0, apart + 1)], end[np.append(apart, len(end) - 1)]


def repeated_places(data: bytes, start: np.ndarray, count: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Of ``count`` places from each ``start``, in order, whether their ``MATCH`` bytes also start at one with a smaller id."""
    text = Text(data)
    place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.repeat(ids, count)
    first = first_of(text.hashes(place, place + MATCH), owner)
    checked = np.flatnonzero(owner > owner[first])
    same = same_bytes(text, place[checked], place[first[checked]])
    out = np.zeros(len(place), bool)
    out[checked[same]] = True
    for i in checked[~same]:  # different strings with one hash: compare with each that shares it
        twins = np.flatnonzero((first == first[i]) & (owner < owner[i]))
        out[i] = any(data[place[j] : place[j] + MATCH] == data[place[i] : place[i] + MATCH] for j in twins)
    return out


@dataclass
class Block:
    """A block's texts in a fixed order, and all its stretches; ``first`` is the equal stretch with the smallest id.

    If the rows have a ``source``, only stretches of one source count as equal.

    Labels are cut to the number of the bucket, above 32 bits that tell those of
    a bucket apart; if two of them fall together, their places merely meet.
    Places with a full label are stretches of their own, and have the bucket of
    the hash of their bytes.
    """

    rows: pa.Table
    texts: list[bytes]
    ids: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    count: np.ndarray
    label: np.ndarray
    bucket: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, buckets: int, full: np.ndarray = np.zeros(0, np.uint64), match: int = MATCH) -> Block:
        rows = rows.sort_by("row").combine_chunks()
        texts = rows["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
        found, content = [[np.zeros(0, np.int64)] * 4], [np.zeros(0, np.uint64)]
        span = np.uint64(buckets << 32)
        for text, owner, start, count, label, place in stretches(texts, match):
            label = label % span
            if len(full):
                chosen = np.isin(label, full)
                run, within = single_places(chosen, count)
                owner, start, label, place = owner[run], start[run] + within, label[run], place[run] + within
                count = np.where(chosen, 1, count)[run]
            found.append([owner, place, count, label.view(np.int64)])
            content.append(text.hashes(start, start + count + match - 1))
        owner, place, count, label = (np.concatenate(x) for x in zip(*found, strict=True))
        ids, label, content = rows["id"].to_numpy(), label.view(np.uint64), np.concatenate(content)
        bucket = np.where(np.isin(label, full), content % span, label) >> np.uint64(32)
        if "source" in rows.column_names:
            source = rows["source"].to_numpy()
            content = mixed(content ^ mixed(source.astype(np.uint64))[owner])
        else:
            source = np.zeros(len(ids), np.int64)
        first = first_of(content, ids[owner])
        copies = np.flatnonzero(first != np.arange(len(first)))
        ends = place + count + match - 1
        string = lambda at: zip(owner[at].tolist(), place[at].tolist(), ends[at].tolist(), strict=True)
        same = [texts[a][b:c] == texts[x][y:z] for (a, b, c), (x, y, z) in zip(string(copies), string(first[copies]), strict=True)]
        same = np.array(same, bool) & (source[owner[copies]] == source[owner[first[copies]]])
        other = copies[~same]  # different stretches with one hash stand for themselves
        first[other] = other
        return cls(rows, texts, ids, owner, place, count, label, bucket, first)


def _packed(group: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """Rows of one per value of ``group``, each with the column's values of that group as bytes."""
    order = np.argsort(group, kind="stable")
    keys, start = np.unique(group[order], return_index=True)
    cut = {name: [part.tobytes() for part in np.split(values[order], start[1:])] if len(keys) else [] for name, values in columns.items()}
    return {"group": keys.astype(np.int64), **cut}


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _labels(table: pa.Table, name: str) -> np.ndarray:
    """Labels whose lower halves are packed in a column, by bucket."""
    size = [len(x) // 4 for x in table[name].to_pylist()]
    return np.repeat(table["bucket"].to_numpy().astype(np.uint64) << np.uint64(32), size) | _joined(table[name], np.uint32)


def text_blocks(docs: DataFrame, key: str, text: str, *more: str) -> tuple[DataFrame, int]:
    """``key, id, text, row, block`` and ``more`` columns of every document, and the number of buckets for its blocks."""
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(-(-size // BLOCK_BYTES), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (BLOCK_BYTES // 32))), 1)
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), last).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *more)
    rows = rows.withColumn("row", F.xxhash64("id", "text", *more))
    return rows.withColumn("block", F.pmod("row", F.lit(blocks))), 4 * blocks


def shared_stretches(rows: DataFrame, buckets: int, match: int = MATCH, full_label: int = FULL_LABEL) -> DataFrame:
    """Different stretches of every block that other documents may hold, packed by bucket.

    ``number`` tells a stretch within its block.  Rows with a ``source`` get it back.
    """
    names = ["number", "id", "count", "data", "full", *(["source"] if "source" in rows.columns else [])]

    def own_labels(group: pa.Table) -> pa.Table:
        """Different labels of a block, by bucket, with the number of places in their different stretches as a power of two."""
        block = Block.of(group, buckets, match=match)
        found, which = np.unique(block.label, return_inverse=True)
        places = np.bincount(which, block.count * (block.first == np.arange(len(which))), len(found))
        packed = _packed(found >> np.uint64(32), {"labels": found.astype(np.uint32), "doublings": np.rint(np.log2(np.maximum(places, 1))).astype(np.uint8)})
        columns = {name: pa.array(packed[name], pa.binary()) for name in ("labels", "doublings")}
        return pa.table({"bucket": packed["group"], "block": np.full(len(packed["group"]), group["block"][0].as_py()), **columns})

    def common_labels(group: pa.Table) -> pa.Table:
        """Of a bucket's labels those of several blocks, and which of them are full, for each of these blocks."""
        lists = [np.frombuffer(x, np.uint32) for x in group["labels"].to_pylist()]
        values, which, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        places = np.bincount(which, np.exp2(_joined(group["doublings"], np.uint8)), len(values))
        chosen = {"labels": values[times > 1], "full": values[(times > 1) & (places > full_label)]}
        columns = {name: pa.array([np.intersect1d(x, y, assume_unique=True).tobytes() for x in lists], pa.binary()) for name, y in chosen.items()}
        return pa.table({"bucket": group["bucket"], "block": group["block"], **columns})

    def send(group: pa.Table, common: pa.Table) -> pa.Table:
        """The block's different stretches that other documents may hold, by bucket; its first row names the full labels."""
        schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *[(n, pa.binary()) for n in names]])
        if not len(group):
            return schema.empty_table()
        full = _labels(common, "full")
        block = Block.of(group, buckets, full, match)
        ids = block.ids[block.owner]
        label, which = np.unique(block.label, return_inverse=True)
        least, most = np.full(len(label), np.iinfo(np.int64).max), np.full(len(label), np.iinfo(np.int64).min)
        np.minimum.at(least, which, ids)
        np.maximum.at(most, which, ids)
        shared = (least < most) | np.isin(label, _labels(common, "labels"))
        number = np.flatnonzero(shared[which] & (block.first == np.arange(len(ids))))
        columns = {"number": number.astype(np.int32), "id": ids[number], "count": block.count[number].astype(np.int32)}
        if "source" in names:
            columns["source"] = block.rows["source"].to_numpy()[block.owner[number]]
        packed = _packed(block.bucket[number], columns)
        data = []
        for part in packed["number"]:
            at = np.frombuffer(part, np.int32)
            data.append(b"".join(block.texts[o][p : p + n + match - 1] for o, p, n in zip(block.owner[at].tolist(), block.place[at].tolist(), block.count[at].tolist(), strict=True)))
        packed |= {"bucket": packed.pop("group"), "block": np.full(len(data), group["block"][0].as_py()), "data": data, "full": [full.tobytes(), *[b""] * len(data)][: len(data)]}
        return pa.table(packed, schema=schema)

    labelled = rows.groupBy("block").applyInArrow(own_labels, "bucket long, block long, labels binary, doublings binary")
    common = labelled.groupBy("bucket").applyInArrow(common_labels, "bucket long, block long, labels binary, full binary")
    return rows.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(send, ", ".join(["bucket long, block long", *[f"{n} binary" for n in names]]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", full_label: int = FULL_LABEL) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` of every document; ``kept`` is the UTF-8 text without repeated bytes.

    A null text counts as empty.  A null id counts as larger than any other, so
    such rows lose what documents with an id hold.  Rows that share an id don't
    affect each other.  An empty table gives no rows.  A label with more than
    ``full_label`` places is full; the result does not depend on it.
    """
    rows, buckets = text_blocks(docs, key, text)

    def judge(group: pa.Table) -> pa.Table:
        """For every stretch, which of its places start a string that a smaller id holds."""
        count = _joined(group["count"], np.int32).astype(np.int64)
        length = count + MATCH - 1
        found = repeated_places(b"".join(group["data"].to_pylist()), np.cumsum(length) - length, count, _joined(group["id"], np.int64))
        own = np.array([len(x) // 4 for x in group["number"].to_pylist()])
        ends = np.cumsum(np.append(0, count))[np.cumsum(own)]
        flags = [np.packbits(x).tobytes() for x in np.split(found, ends[:-1])]
        return pa.table({"block": group["block"], "number": group["number"], "flags": pa.array(flags, pa.binary()), "full": group["full"]})

    kind = rows.schema["key"].dataType.simpleString()

    def cut(group: pa.Table, judged: pa.Table) -> pa.Table:
        """Texts without the bytes that repeated places cover."""
        schema = pa.schema([(key, group.schema.field("key").type), *[(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")], ("kept", pa.binary())])
        if not len(group):
            return schema.empty_table()
        block = Block.of(group, buckets, _joined(judged["full"], np.uint64))
        start = np.cumsum(block.count) - block.count
        repeated = np.zeros(int(block.count.sum()), bool)
        for number, flags in zip(judged["number"].to_pylist(), judged["flags"].to_pylist(), strict=True):
            at = np.frombuffer(number, np.int32)
            count = block.count[at]
            places = np.repeat(start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
            repeated[places] = np.unpackbits(np.frombuffer(flags, np.uint8), count=len(places)).astype(bool)
        ids = block.ids[block.owner]
        copies = np.flatnonzero(block.first != np.arange(len(ids)))
        for i, first, later in zip(copies.tolist(), block.first[copies].tolist(), (ids[copies] > ids[block.first[copies]]).tolist(), strict=True):
            repeated[start[i] : start[i] + block.count[i]] = later or repeated[start[first] : start[first] + block.count[i]]
        offsets = np.searchsorted(block.owner, np.arange(len(block.texts) + 1))
        bounds = np.append(start, len(repeated))[offsets].tolist()
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, a, b in zip(block.texts, bounds, bounds[1:], strict=False):
            begin, end = covered(repeated[a:b])
            kept = b"".join(text[x:y] for x, y in zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True))
            for name, value in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", len(begin)), ("kept", kept)):
                out[name].append(value)
        return pa.table({key: block.rows["key"], **out}, schema=schema)

    judged = shared_stretches(rows, buckets, full_label=full_label).groupBy("bucket").applyInArrow(judge, "block long, number binary, flags binary, full binary")
    return rows.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(cut, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
