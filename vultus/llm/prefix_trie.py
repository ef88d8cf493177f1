"""The trie of all conversations' beginnings, and what sharing them saves.

Conversations that start alike share nodes of a trie whose edges are turns.  It is
built as a burst trie.  All conversations start in one container at the root.  A
container that holds too many different ones bursts: it becomes a head of the
trie, and its conversations move on to containers of their own by their next turn.
What remains are containers of bounded size, dealt to shards; a shard sorts each
container's turn sequences and sweeps over them once, opening a node wherever a
sequence leaves the one before.  The heads' figures are then summed from the
containers below, from the deepest head up.

Turns travel as 16-byte digests, and equal conversations as one sequence, so
neither long texts nor very many copies weigh on a container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.ordered import fold_in_order
from vultus.llm.scratch import Scratch
from vultus.session import ship_package

CONTAINER_SEQUENCES = 4096
MOST_HEADS = 100_000
ID_BYTES = 16
NO_MEMBERS = sha256().hexdigest()
NODE = "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class _Joined:
    """Digest of the comma-joined texts, their number and the first place."""

    def __init__(self):
        self.digest, self.count, self.first = sha256(), 0, None

    def add(self, row: dict) -> None:
        self.digest.update(("," if self.count else "").encode() + row["ids"].encode())
        self.first = row["first"] if self.first is None else self.first
        self.count += row["n"]

    def result(self) -> tuple:
        return self.first, self.count, self.digest.hexdigest()


def _member_digests(members: DataFrame) -> DataFrame:
    """``sequence, conv_id, n, ends_sha256`` of ``members(sequence, conv_id)``: smallest id, number, and digest of the ids in order.

    Ids are first joined where a range of them lies together, so that the task that
    digests a sequence with very many members reads few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, ids = batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i, s in enumerate(sequence) if i == 0 or s != sequence[i - 1]]
            runs = list(zip(starts, [*starts[1:], len(ids)], strict=True)) if starts else []
            yield pa.RecordBatch.from_pydict(
                {
                    "sequence": pa.array([sequence[a] for a, _ in runs], pa.string()),
                    "first": pa.array([ids[a] for a, _ in runs], pa.int64()),
                    "n": pa.array([b - a for a, b in runs], pa.int64()),
                    "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string()),
                }
            )

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = members.repartitionByRange(parts, "sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    joined = ordered.mapInArrow(join, "sequence string, first long, n long, ids string")
    return fold_in_order(joined, "sequence", ["first"], _Joined, "conv_id long, n long, ends_sha256 string")


def sweep(sequences: list[tuple[bytes, list[int], int, int, str]], depth: int) -> list[list]:
    """Nodes of one container, parents before children; the first is the container's top, at ``depth``.

    ``sequences`` has, in order of their turns' digests: digests, code points of each
    turn's text, smallest conversation, number of conversations, digest of their ids.
    A node is [depth, smallest conversation, parent's place, conversations, children,
    leaves, saved code points, digest, code points of its last text].
    """
    path, _, least, _, _ = sequences[0]
    nodes = [[depth, least, -1, 0, 0, 0, 0, NO_MEMBERS, sequences[0][1][depth - 1] if depth else 0]]
    open_nodes, before = [0], path
    for path, sizes, least, count, ends in sequences:
        shared, end = depth, min(len(path), len(before)) // ID_BYTES
        while shared < end and path[shared * ID_BYTES : (shared + 1) * ID_BYTES] == before[shared * ID_BYTES : (shared + 1) * ID_BYTES]:
            shared += 1
        del open_nodes[min(shared, depth + len(open_nodes) - 1) - depth + 1 :]
        for at in range(depth + len(open_nodes), len(path) // ID_BYTES + 1):
            nodes.append([at, least, open_nodes[-1], 0, 0, 0, 0, NO_MEMBERS, sizes[at - 1]])
            open_nodes.append(len(nodes) - 1)
        last = nodes[open_nodes[-1]]
        last[1], last[3], last[7] = min(last[1], least), count, ends
        before = path
    for node in reversed(nodes):
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[2] >= 0:
            parent = nodes[node[2]]
            parent[1] = min(parent[1], node[1])
            parent[3] += node[3]
            parent[4] += 1
            parent[5] += node[5]
            parent[6] += node[6]
    return nodes


def _sequences(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """Different sequences of turns: ``path`` (digests), ``sizes``, and ``conv_id, n, ends_sha256`` of the conversations that have it."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.md5(text("role")), F.md5(text("text")))).alias("id"), F.length(text("text")).alias("size"))
    named = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        named = named.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    whole = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.array_join(F.transform("t", lambda t: t["id"]), "")
    held = scratch.save(whole.select(F.col("conv_id").cast("long"), F.md5(path).alias("sequence"), F.unhex(path).alias("path"), F.transform("t", lambda t: t["size"]).alias("sizes")))
    different = held.groupBy("sequence").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    return different.join(_member_digests(held.select("sequence", "conv_id")), "sequence").drop("sequence")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_sequences: int = CONTAINER_SEQUENCES) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    A node stands for a beginning of ``depth`` turns and is named by the smallest
    conversation that has it.  Columns: ``conv_id, depth, parent_conv_id`` (null at
    the root), ``n_convs`` (conversations that start so), ``n_children``,
    ``n_leaves`` (nodes without children below, or itself), ``saved_tokens`` (code
    points of texts at and below the node that sharing saves) and ``ends_sha256``
    (digest of the ids of the conversations that end here).

    ``conversations(conv_id)`` may name some that have no turns.  A null turn comes
    first, a null role or text is empty, repeated rows are repeated turns, and rows
    without ``conv_id`` take no part.  An empty table gives no rows.  Texts are
    never gathered, but the digests of a single conversation's turns are: a million
    turns take about 50 MB.
    """
    spark = turns.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "prefix-trie")
    held = scratch.save(_sequences(turns, conversations, scratch).select("*", F.lit("").alias("head"), F.lit(0).alias("depth")))
    limit = max(container_sequences, held.count() // MOST_HEADS)

    settled, heads, ends = [], [], []
    while True:  # once for every turn that more than ``limit`` different sequences share
        big = held.groupBy("head").count().where(F.col("count") > limit).select("head")
        moving = scratch.save(held.join(F.broadcast(big), "head", "left_semi"))  # at most MOST_HEADS
        settled.append(held.join(F.broadcast(big), "head", "left_anti"))
        if moving.isEmpty():
            break
        here = F.length("path") == ID_BYTES * F.col("depth")
        size = F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0)
        heads.append(scratch.save(moving.groupBy("head", "depth").agg(F.first(size).alias("size"), F.first(F.col("parent") if "parent" in moving.columns else F.lit(None).cast("string")).alias("parent"))))
        ends.append(moving.where(here).select("head", "conv_id", "n", "ends_sha256"))
        following = F.md5(F.concat("head", F.hex(F.substring("path", ID_BYTES * F.col("depth") + 1, F.lit(ID_BYTES)))))
        held = moving.where(~here).withColumns({"parent": F.col("head"), "head": following, "depth": F.col("depth") + 1})

    containers = settled[0]
    for more in settled[1:]:
        containers = containers.unionByName(more, allowMissingColumns=True)
    if "parent" not in containers.columns:
        containers = containers.withColumn("parent", F.lit(None).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, depth, parent = None, [], 0, None

        def nodes() -> pa.RecordBatch:
            found = sweep(rows, depth)
            column = lambda i, kind: pa.array([x[i] for x in found], kind)
            above = [found[x[2]][1] if x[2] >= 0 else None for x in found]
            values = [column(0, pa.int32()), column(1, pa.int64()), pa.array(above, pa.int64()), *[column(i, pa.int64()) for i in (3, 4, 5, 6)], column(7, pa.string())]
            return pa.RecordBatch.from_arrays([*values, pa.array([parent, *[None] * (len(found) - 1)], pa.string())], names=names)

        names = [c.split()[0] for c in f"{NODE}, head string".split(", ")]
        done: list[pa.RecordBatch] = []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("head", "depth", "parent", "path", "sizes", "conv_id", "n", "ends_sha256"))
            for head, at, above, *row in zip(*columns, strict=True):
                if rows and head != now:
                    done.append(nodes())
                    rows = []
                now, depth, parent = head, at, above
                rows.append(tuple(row))
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
            done = []
        if rows:
            yield nodes()

    shards = containers.repartition("head").sortWithinPartitions("head", "path")
    nodes = scratch.save(shards.mapInArrow(run, f"{NODE}, head string"))
    if not heads:
        return nodes.drop("head")

    # A head sums up what lies directly below it: the tops of its containers and the heads one turn further.
    below = nodes.where("head is not null").select("head", "conv_id", "n_convs", "n_leaves", "saved_tokens")
    figures = []
    for held_heads, ended in reversed(list(zip(heads, ends, strict=True))):
        tops = below.unionByName(figures[-1].select(F.col("parent").alias("head"), "conv_id", "n_convs", "n_leaves", "saved_tokens")) if figures else below
        sums = tops.groupBy("head").agg(F.min("conv_id").alias("least"), F.sum("n_convs").alias("convs"), F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        joined = held_heads.join(sums, "head").join(ended, "head", "left")
        n_convs = F.col("convs") + F.coalesce("n", F.lit(0))
        figures.append(
            scratch.save(
                joined.select(
                    "head", "parent", "depth", F.least("least", "conv_id").alias("conv_id"), n_convs.alias("n_convs"), "n_children", "n_leaves",
                    (F.col("saved") + (n_convs - 1) * F.col("size")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
                )
            )
        )
    inner = figures[0]
    for more in figures[1:]:
        inner = inner.unionByName(more)
    names = inner.select(F.col("head").alias("above"), F.col("conv_id").alias("above_id"))
    everything = nodes.unionByName(inner.withColumn("head", F.col("parent")).withColumn("parent_conv_id", F.lit(None).cast("long")).drop("parent"))
    joined = everything.join(names, F.col("head") == F.col("above"), "left")
    return joined.select(*[F.coalesce("parent_conv_id", "above_id").alias(c) if c == "parent_conv_id" else F.col(c) for c in (x.split()[0] for x in NODE.split(", "))])
