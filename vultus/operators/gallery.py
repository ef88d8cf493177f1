"""Upkeep of a gallery: few exemplars for many vectors, and how much subjects resemble strangers."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.operators.pivot_cells import unit_rows, vector_matrix, visit_groups
from vultus.operators.vector_blocks import blocks_by, in_blocks, meet
from vultus.session import ensure_checkpoint_dir, ship_package

GROUP_ROWS = 4096
LEVELS = np.arange(101) / 100


def _units(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unit_rows(vector_matrix(table.column("embedding"), table.num_rows))


def _near(a: np.ndarray, b: np.ndarray, max_distance: float) -> np.ndarray:
    return np.round(1 - a @ b.T, 9) <= max_distance


def exemplars(rows: DataFrame, max_distance: float = 0.4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``vec_id, label, embedding, n_covered`` of few rows per label that are near all its others and not near each other.

    ``rows`` has ``vec_id, label, embedding``, without zero vectors.  The first rows
    of every label choose in one task, by id.  Where a label has more, those near
    its exemplars are done, and the rest take part in the next round.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ship_package(rows.sparkSession)
    every = rows.select("vec_id", "label", "embedding").checkpoint()

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unit, kept = _units(table), []
        for i in range(len(unit)):
            if not kept or not _near(unit[i : i + 1], unit[kept], max_distance).any():
                kept.append(i)
        return table.take(pa.array(kept)).select(["vec_id", "label", "embedding"])

    def visits(chosen: DataFrame, others: DataFrame):
        members = chosen.withColumn("cell", F.col("label"))
        members, visitors = visit_groups(members, others.select("*", F.col("vec_id").alias("id"), F.col("label").alias("cell")), group_rows)
        return visitors.groupBy("cell", "part").cogroup(members.groupBy("cell", "part"))

    def uncovered(others: pa.Table, chosen: pa.Table) -> pa.Table:
        near = _near(_units(others), _units(chosen), max_distance).any(axis=1) if others.num_rows and chosen.num_rows else np.zeros(others.num_rows, bool)
        return others.filter(pa.array(~near)).select(["vec_id", "label", "embedding"])

    def covered(others: pa.Table, chosen: pa.Table) -> pa.Table:
        near = _near(_units(chosen), _units(others), max_distance).sum(axis=1) if others.num_rows and chosen.num_rows else np.zeros(chosen.num_rows, np.int64)
        return pa.table({"vec_id": chosen.column("vec_id"), "n": pa.array(near, pa.int64())})

    schema = every.schema
    pool, found = every, None
    while True:
        first = pool.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy("vec_id"))).where(F.col("n") <= group_rows).drop("n")
        new = first.groupBy("label").applyInArrow(choose, schema).checkpoint()
        found = new if found is None else found.unionByName(new)
        large = pool.groupBy("label").count().where(F.col("count") > group_rows).select("label")
        pool = visits(new, pool.join(large, "label", "left_semi").select(*schema.names)).applyInArrow(uncovered, schema).checkpoint()
        if pool.isEmpty():
            break
    counts = visits(found, every).applyInArrow(covered, "vec_id bigint, n bigint").groupBy("vec_id").agg(F.sum("n").alias("n_covered"))
    return found.join(counts, "vec_id")


def likeness_levels(rows: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``label, own, level, n``: how many rows reach which similarity, in hundredths, to a label's rows other than themselves.

    ``own`` tells the label's own rows from strangers.  ``rows`` has ``vec_id, label,
    embedding``.  Everyone must be compared, so each stored block of the gallery reads
    all rows, block by block.  A label's rows lie in one block, where only counts
    leave the task; a label too large for that is spread, and its rows' best
    similarities are merged afterwards.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    every = rows.select("vec_id", "label", "embedding").checkpoint()
    blocks = max(1, ceil(every.count() / group_rows))
    wide = every.groupBy("label").count().where(F.col("count") > group_rows // 2).select("label", F.ceil(F.col("count") / group_rows).cast("int").alias("parts"))
    before = Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)  # a label in here fills half a block, so they are few
    wide = wide.withColumn("first", F.lit(blocks) + F.coalesce(F.sum("parts").over(before), F.lit(0)).cast("int")).checkpoint()
    total = blocks + (wide.agg(F.sum("parts")).first()[0] or 0)
    own_block = F.coalesce(F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"), F.pmod(F.xxhash64("label"), F.lit(blocks)).cast("int"))
    gallery = every.join(F.broadcast(wide), "label", "left").select("vec_id", "label", "embedding", F.col("parts").isNotNull().alias("wide"), own_block.alias("gallery"))
    schema = pa.schema([("label", pa.int32()), ("own", pa.bool_()), ("level", pa.int32()), ("vec_id", pa.int64()), ("n", pa.int64())])

    def compare(held: pa.Table, asking: Iterable[pa.Table]) -> pa.Table:
        held = held.sort_by("label")
        unit, held_ids, labels, spread = _units(held), held.column("vec_id").to_numpy(), held.column("label").to_numpy(), held.column("wide")[0].as_py()
        first = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        counts, found = np.zeros(len(first) * 256, np.int64), [schema.empty_table()]
        for asked in (part for table in asking for part in table.to_batches(max_chunksize=512)):
            ids, own_labels = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
            likeness = _units(asked) @ unit.T
            themselves = np.flatnonzero(np.isin(ids, held_ids))
            likeness[themselves] = np.where(ids[themselves, None] == held_ids, -np.inf, likeness[themselves])
            best = np.round(np.maximum.reduceat(likeness, first, axis=1), 9)
            level = np.where(best > -np.inf, np.searchsorted(LEVELS, best, side="right") - 1, -2)
            own = own_labels[:, None] == labels[first]
            if spread:
                columns = [np.full(len(ids), labels[0]), own[:, 0], level[:, 0], ids, np.ones(len(ids), np.int64)]
                found.append(pa.table(columns, names=schema.names).cast(schema))
            else:
                counts += np.bincount(((np.arange(len(first)) * 2 + own) * 128 + level + 2).ravel(), minlength=len(counts))
        code = np.flatnonzero(counts)
        columns = [labels[first][code // 256], code // 128 % 2 == 1, code % 128 - 2, pa.nulls(len(code), pa.int64()), counts[code]]
        return pa.concat_tables([*found, pa.table(columns, names=schema.names).cast(schema)])

    found = meet(blocks_by(gallery, "gallery", total), in_blocks(every, "embedding", group_rows), compare, "label int, own boolean, level int, vec_id bigint, n bigint")
    merged = found.where("vec_id is not null").groupBy("label", "own", "vec_id").agg(F.max("level").alias("level"), F.lit(1).cast("bigint").alias("n"))
    counted = found.where("vec_id is null").drop("vec_id").unionByName(merged.drop("vec_id"))
    return counted.where("level > -2").groupBy("label", "own", "level").agg(F.sum("n").alias("n"))
