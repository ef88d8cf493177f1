"""Exact cosine nearest-neighbour matching of face vectors.

The search is exact, like a full similarity matrix, but never materialises
all pairs as rows.  Three physical strategies return identical rows:

* **broadcast** - when the gallery's size is proven small (row count x
  dimension checked against ``broadcast_bytes``) it is shipped once to every
  executor and each probe batch is multiplied against it inside an Arrow map.
  No shuffle of the probes.
* **blocks** - otherwise probes and gallery are stored in blocks, and each block of
  probes reads the gallery's blocks one after another.  Every row is moved once,
  whatever the vectors look like.
* **cells** - on request, for vectors in tight groups that lie far apart, the
  gallery is dealt to cells around pivots.  Each probe
  first searches the cell nearest to it, whose ``k``-th best similarity is a
  bound, and then only the cells that could hold something better.  A window
  per probe merges what was found.  Memory per task is bounded by the cell size.

Ranking is by similarity rounded to 9 places (descending), then gallery id,
in all strategies, so that summation-order noise never reorders results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.operators.arrow_map import spread
from vultus.operators.pivot_cells import PivotCells, routed, visit_groups
from vultus.operators.pivot_cells import unit_rows as _unit_rows
from vultus.operators.pivot_cells import vector_matrix as _matrix
from vultus.operators.vector_blocks import in_blocks, meet, rows_per_block
from vultus.session import ensure_checkpoint_dir, ship_package

NEIGHBOUR_SCHEMA = "probe_id bigint, rank int, gallery_id bigint, gallery_label int, similarity double, sim_key double"

CURRENT_MODEL = "embedder_v2"
DIM = 512
BROADCAST_BYTES = 32 << 20  # every Python worker of an executor holds such a gallery, and once more at unit length


# --- gallery selection -------------------------------------------------------


def enrolled_vectors(face_vectors: DataFrame, model_id: str = CURRENT_MODEL, dim: int | None = DIM) -> DataFrame:
    """Labelled vectors of the current model that can be enrolled.

    Keeps rows with a label, a source other than ``failed`` and a valid
    embedding (not null, ``dim`` values, no NaN).  Replayed appends - rows
    equal in path and content hash - count once, keeping the lowest vec_id.
    The de-duplication is a partial aggregate, so a hot path cannot pile
    into one task.
    """
    rows = face_vectors.where(
        (F.col("model_id") == model_id)
        & F.col("label").isNotNull()
        & (F.col("source") != "failed")
        & C.valid_vector("embedding", dim)
    )
    return dedupe_by_file(rows)


def dedupe_by_file(rows: DataFrame) -> DataFrame:
    """One row per (path, content_hash) - nulls compare equal - with the lowest vec_id."""
    keep = F.min_by(F.struct("vec_id", "label", "embedding"), "vec_id").alias("r")
    return rows.groupBy("path", "content_hash").agg(keep).select(
        "r.vec_id", "path", "content_hash", "r.label", "r.embedding"
    )


def crop_vectors(face_vectors: DataFrame, model_id: str = CURRENT_MODEL) -> DataFrame:
    """Vectors of scene crops (det_id set) for the model, with a validity flag."""
    return face_vectors.where(F.col("det_id").isNotNull() & (F.col("model_id") == model_id)).select(
        "vec_id", "det_id", "embedding", C.valid_vector("embedding", DIM).alias("valid")
    )


# --- stratified split --------------------------------------------------------


def stratified_split(
    rows: DataFrame,
    test_size: float = 0.3,
    seed: int = 42,
    id_col: str = "vec_id",
    label_col: str = "label",
    hash_digits: int = 3,
) -> DataFrame:
    """Seeded per-class hold-out split: ``id, label, rn, is_test``.

    Within each label rows are ordered by ``md5(seed || ':' || id)`` then id
    and numbered ``rn``; with ``n`` rows the first
    ``min(floor(test_size * n + 0.5), n - 1)`` are test (exact decimal
    arithmetic).  The numbering never sorts a whole class in one task: each
    class is cut into up to ``16 ** hash_digits`` ranges by the leading hex
    digits of the order key, ranges are numbered independently, and a small
    per-range count table supplies each range's offset.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    keys = rows.select(
        F.col(id_col).alias("_id"),
        F.col(label_col).alias("_label"),
        key.alias("_h"),
    ).withColumn("_bucket", F.conv(F.substring("_h", 1, hash_digits), 16, 10).cast("int"))

    counts = keys.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_label = Window.partitionBy("_label")
    offsets = counts.select(
        "_label",
        "_bucket",
        (F.sum("_cnt").over(by_label.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_cnt").over(by_label).alias("_n"),
    ).fillna(0, ["_off"])

    local = keys.withColumn(
        "_lrn", F.row_number().over(Window.partitionBy("_label", "_bucket").orderBy("_h", "_id"))
    )
    ts = F.lit(Decimal(str(test_size)))
    n = F.col("_n")
    n_test = F.least(F.floor(ts * n.cast("decimal(20,0)") + F.lit(Decimal("0.5"))).cast("bigint"), n - 1)
    return local.join(offsets, ["_label", "_bucket"]).select(
        F.col("_id").alias(id_col),
        F.col("_label").alias(label_col),
        (F.col("_off") + F.col("_lrn")).cast("int").alias("rn"),
        ((F.col("_off") + F.col("_lrn")) <= n_test).alias("is_test"),
    )


def split_rows(enrolled: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Enrolled rows with ``rn`` and ``is_test`` joined back by vec_id."""
    split = stratified_split(enrolled, test_size, seed).select("vec_id", "rn", "is_test")
    return enrolled.join(split, "vec_id")


# --- local top-k kernel --------------------------------------------------------


def local_top_k(
    probe_ids: np.ndarray,
    probes: np.ndarray,
    gallery_ids: np.ndarray,
    gallery_labels: pa.Array,
    gallery: np.ndarray,
    k: int,
    chunk_cells: int = 4_000_000,
    gallery_is_unit: bool = False,
    ignored_labels: pa.Array | None = None,
) -> pa.Table:
    """Best ``k`` gallery rows per probe, exact, by (rounded similarity desc, id asc).

    ``ignored_labels`` names one label per probe whose gallery rows do not count.

    Vectorised per chunk of probes: the k-th best rounded similarity of each
    probe bounds a candidate set (ties included), and one lexsort over the
    candidates orders them by probe, similarity and id.
    """
    m, n = len(probe_ids), len(gallery_ids)
    if m == 0 or n == 0:
        return _NEIGHBOUR_ARROW.empty_table()
    qn = _unit_rows(probes)
    gn = gallery if gallery_is_unit else _unit_rows(gallery)
    kk = min(k, n)
    if ignored_labels is not None:
        ignored, held = (x.cast(pa.float64()).to_numpy(zero_copy_only=False) for x in (ignored_labels, gallery_labels))
    step = max(1, chunk_cells // n)
    parts = []
    for s in range(0, m, step):
        sims = qn[s : s + step] @ gn.T
        keys = np.round(sims, 9)
        if ignored_labels is not None:
            keys[ignored[s : s + step, None] == held] = -np.inf
        if kk < n:
            kth = -np.partition(-keys, kk - 1, axis=1)[:, kk - 1]
        else:
            kth = keys.min(axis=1)
        r, c = np.nonzero(keys >= kth[:, None])
        order = np.lexsort((gallery_ids[c], -keys[r, c], r))
        r, c = r[order], c[order]
        rank = np.arange(len(r)) - np.searchsorted(r, np.arange(sims.shape[0]))[r]
        keep = (rank < kk) & (keys[r, c] > -np.inf)
        r, c, rank = r[keep], c[keep], rank[keep]
        parts.append(
            pa.table(
                {
                    "probe_id": pa.array(probe_ids[s + r].astype(np.int64)),
                    "rank": pa.array((rank + 1).astype(np.int32)),
                    "gallery_id": pa.array(gallery_ids[c].astype(np.int64)),
                    "gallery_label": gallery_labels.take(pa.array(c)).cast(pa.int32()),
                    "similarity": pa.array(sims[r, c]),
                    "sim_key": pa.array(keys[r, c]),
                },
                schema=_NEIGHBOUR_ARROW,
            )
        )
    return pa.concat_tables(parts)


_NEIGHBOUR_ARROW = pa.schema(
    [
        ("probe_id", pa.int64()),
        ("rank", pa.int32()),
        ("gallery_id", pa.int64()),
        ("gallery_label", pa.int32()),
        ("similarity", pa.float64()),
        ("sim_key", pa.float64()),
    ]
)


def _labels(col) -> pa.Array:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    return arr.cast(pa.int32())


# --- strategies ------------------------------------------------------------------


def top_k_neighbours(
    probes: DataFrame,
    gallery: DataFrame | ShippedGallery,
    k: int,
    probe_id: str = "vec_id",
    probe_vec: str = "embedding",
    gallery_id: str = "vec_id",
    gallery_label: str = "label",
    gallery_vec: str = "embedding",
    strategy: str = "auto",
    broadcast_bytes: int = BROADCAST_BYTES,
    block_rows: int | None = None,
    block_bytes: int = 128 << 20,
    ignored_label: str | None = None,
) -> DataFrame:
    """Exact top-``k`` cosine neighbours: probe_id, rank, gallery_id, gallery_label, similarity.

    Probes and gallery must hold valid, equal-length vectors.  ``strategy`` is
    ``auto`` (broadcast when the checked gallery size allows, else blocks),
    ``broadcast``, ``blocks`` or ``cells``.  ``k`` larger than the gallery returns
    every gallery row.  Blocks hold ``block_rows`` vectors, by default as many as
    suit their length.  Cells hold ``block_rows`` vectors, by default as many as
    fit ``block_bytes`` in double precision for the vectors' length.  With
    ``ignored_label``, a column of the probes, gallery rows of that label do
    not count for the probe.
    """
    spark = probes.sparkSession
    ship_package(spark)
    ignored = [] if ignored_label is None else [F.col(ignored_label).cast("int").alias("plabel")]
    p = probes.select(F.col(probe_id).alias("pid"), F.col(probe_vec).alias("pvec"), *ignored)
    if isinstance(gallery, ShippedGallery):
        return _search_shipped(p, gallery, k).select("probe_id", "rank", "gallery_id", "gallery_label", "similarity")
    g = gallery.select(
        F.col(gallery_id).alias("gid"), F.col(gallery_label).cast("int").alias("glabel"), F.col(gallery_vec).alias("gvec")
    )
    if strategy not in ("auto", "broadcast", "blocks", "cells"):
        raise ValueError(f"unknown strategy {strategy!r}")
    res = None
    if strategy == "blocks":
        res = _top_k_by_blocks(p, g, k, block_rows)
    elif strategy != "cells":
        # the gallery's size is proven from a count before any of it is collected;
        # it stays persisted for that count and the collect or the blocks, after
        # which the search no longer needs it
        g = g.persist()
        try:
            stats = g.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("gvec")).alias("d")).first()
            fits = int(stats["n"]) * max(int(stats["d"] or 0), 1) * 8 <= broadcast_bytes
            if strategy == "broadcast" and not fits:
                raise ValueError(f"gallery exceeds the broadcast limit of {broadcast_bytes} bytes; use 'blocks'")
            if fits:
                res = _search_shipped(p, _shipped(g, broadcast_bytes), k)
            else:
                # probes are as long as the gallery's vectors, so theirs need not be measured
                res = _top_k_by_blocks(p, g, k, block_rows or rows_per_block(stats["d"]))
        finally:
            g.unpersist()
    if res is None:
        if block_rows is None:
            dim = g.agg(F.max(F.size("gvec"))).first()[0] or 1
            block_rows = max(1_000, block_bytes // (8 * int(dim)))
        res = _top_k_by_cells(p, g, k, block_rows)
    return res.select("probe_id", "rank", "gallery_id", "gallery_label", "similarity")


@dataclass
class ShippedGallery:
    """A gallery that every executor holds, for many searches; takes a gallery's place in them."""

    rows: Broadcast


def ship_gallery(gallery: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> ShippedGallery | DataFrame:
    """Send ``gallery(vec_id, label, embedding)``, a stored table, to the executors once; one above the limit is returned as it is."""
    size = gallery.agg(F.sum(F.size("embedding").cast("bigint"))).first()[0] or 0
    if size * 8 > broadcast_bytes:
        return gallery
    named = gallery.select(F.col("vec_id").alias("gid"), F.col("label").cast("int").alias("glabel"), F.col("embedding").alias("gvec"))
    return _shipped(named, broadcast_bytes)


def _shipped(g: DataFrame, broadcast_bytes: int) -> ShippedGallery:
    table = g.toArrow()
    n = table.num_rows
    gal = _matrix(table.column("gvec"), n)
    if gal.nbytes > broadcast_bytes:
        raise ValueError(f"gallery of {gal.nbytes} bytes exceeds the broadcast limit {broadcast_bytes}")
    payload = (
        np.asarray(table.column("gid").to_numpy(zero_copy_only=False), dtype=np.int64),
        table.column("glabel").to_pylist(),
        gal,
    )
    return ShippedGallery(g.sparkSession.sparkContext.broadcast(payload))


def _search_shipped(p: DataFrame, gallery: ShippedGallery, k: int) -> DataFrame:
    rows = gallery.rows

    def run(batches):
        gids, glabels, gmat = rows.value
        labels = pa.array(glabels, type=pa.int32())
        unit = _unit_rows(gmat)
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            pids = batch.column("pid").to_numpy(zero_copy_only=False)
            pm = _matrix(batch.column("pvec"), m)
            ignored = batch.column("plabel") if "plabel" in batch.schema.names else None
            res = local_top_k(pids, pm, gids, labels, unit, k, gallery_is_unit=True, ignored_labels=ignored)
            yield from res.to_batches()

    return spread(p).mapInArrow(run, NEIGHBOUR_SCHEMA)


def _exact(left: np.ndarray, right: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Similarities in double precision of chosen pairs of unit vectors."""
    if len(row) > len(left) * len(right) // 64:
        return (left @ right.T)[row, column]
    out, step = np.empty(len(row)), max(1, 1_000_000 // left.shape[1])
    for at in range(0, len(row), step):
        piece = slice(at, at + step)
        out[piece] = np.einsum("ij,ij->i", left[row[piece]], right[column[piece]])
    return out


def _slack(length: int) -> float:
    """More than single precision can change a difference of two similarities of unit vectors of this length."""
    return (length + 8) * 2.0**-23 + 1e-8


def best_of_blocks(asked: pa.Table, blocks: Iterable[pa.Table], k: int, tile_rows: int = 512) -> pa.Table:
    """Best ``k`` of all the blocks' gallery rows per probe, ranked as by :func:`local_top_k`.

    Single precision finds the rows that could be among the best, with room for
    its error; only these are compared exactly.
    """
    ids, unit = asked.column("pid").to_numpy(), _unit_rows(_matrix(asked.column("pvec"), asked.num_rows))
    rough_unit, slack = unit.astype(np.float32), _slack(unit.shape[1])
    ignored = asked.column("plabel").cast(pa.float64()).to_numpy() if "plabel" in asked.column_names else None
    bound = np.full(len(ids), -np.inf)
    none = np.zeros(0)
    best = {s: (none.astype(np.int64), none, none, none.astype(np.int64), none) for s in range(0, len(ids), tile_rows)}
    for held in blocks:
        others = _unit_rows(_matrix(held.column("gvec"), held.num_rows))
        rough_others = others.astype(np.float32)
        other_ids, labels = held.column("gid").to_numpy(), held.column("glabel").cast(pa.float64()).to_numpy()
        for s in best:
            tile = slice(s, s + tile_rows)
            rough = rough_unit[tile] @ rough_others.T
            if ignored is not None:
                rough[ignored[tile, None] == labels] = -np.inf
            floor = bound[tile].copy()
            unbound = np.flatnonzero(floor == -np.inf)
            if len(unbound) and k <= len(others):
                kth = -np.partition(-rough[unbound], k - 1, axis=1)[:, k - 1]
                floor[unbound] = np.where(np.isnan(kth), -np.inf, kth)
            row, column = np.nonzero(rough >= (floor - slack).astype(np.float32)[:, None])
            possible = rough[row, column] > -np.inf
            row, column = row[possible], column[possible]
            if not len(row):
                continue
            likeness = _exact(unit[tile], others, row, column)
            new = (row, np.round(likeness, 9), likeness, other_ids[column], labels[column])
            row, key, likeness, found, label = (np.concatenate(x) for x in zip(best[s], new, strict=True))
            order = np.lexsort((found, -key, row))
            row = row[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            order = order[rank < k]
            best[s] = (row[rank < k], key[order], likeness[order], found[order], label[order])
            full = rank == k - 1
            bound[s + row[full]] = best[s][1][full[rank < k]]
    sizes = [len(x[0]) for x in best.values()]
    row, key, likeness, found, label = (np.concatenate(x) for x in zip(*best.values(), strict=True))
    row += np.repeat(np.array(list(best)), sizes)
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    columns = [ids[row], rank, found, pa.array(label, from_pandas=True), likeness, key]
    return pa.table(columns, names=_NEIGHBOUR_ARROW.names).cast(_NEIGHBOUR_ARROW)


def _top_k_by_blocks(p: DataFrame, g: DataFrame, k: int, block_rows: int | None) -> DataFrame:
    found = meet(in_blocks(p, "pvec", block_rows), in_blocks(g, "gvec", block_rows), lambda asked, held: best_of_blocks(asked, held, k), NEIGHBOUR_SCHEMA)
    w = Window.partitionBy("probe_id").orderBy(F.col("sim_key").desc(), F.col("gallery_id"))
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _top_k_by_cells(p: DataFrame, g: DataFrame, k: int, cell_rows: int) -> DataFrame:
    ensure_checkpoint_dir(p.sparkSession)
    probes = p.withColumnRenamed("pid", "id").checkpoint()
    gallery = g.withColumnRenamed("gid", "id").checkpoint()
    cells = PivotCells.of(gallery, "gvec", cell_rows)
    if cells is None:
        return p.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    every = np.arange(len(cells.pivot))
    members = routed(gallery, lambda batch: cells.home(_units(batch, "gvec"), batch.column("id").to_numpy())[:, None] == every)

    def best(visitors: DataFrame) -> DataFrame:
        left, right = visit_groups(members, visitors, cell_rows)
        return right.groupBy("cell", "part").cogroup(left.groupBy("cell", "part")).applyInArrow(pair, NEIGHBOUR_SCHEMA)

    def pair(asked: pa.Table, held: pa.Table) -> pa.Table:
        m, n = asked.num_rows, held.num_rows
        return local_top_k(
            asked.column("id").to_numpy(),
            _matrix(asked.column("pvec"), m),
            held.column("id").to_numpy(),
            _labels(held.column("glabel")),
            _matrix(held.column("gvec"), n),
            k,
            ignored_labels=_labels(asked.column("plabel")) if "plabel" in asked.column_names else None,
        )

    first = best(routed(probes, lambda batch: cells.nearest_cell(_units(batch, "pvec"))[:, None] == every)).checkpoint()
    bounds = first.groupBy("probe_id").agg(F.min(F.when(F.col("rank") == k, F.col("sim_key"))).alias("bound"))
    bounded = probes.join(bounds, F.col("id") == F.col("probe_id"), "left").drop("probe_id").withColumn("bound", F.coalesce("bound", F.lit(-2.0)))

    def better(batch: pa.RecordBatch) -> np.ndarray:
        unit = _units(batch, "pvec")
        gaps = cells.gaps(unit)
        reached = (np.cos(np.minimum(gaps, np.pi)) >= batch.column("bound").to_numpy()[:, None] - 1e-8) & (cells.low <= cells.high)
        return reached & (cells.nearest_cell(unit)[:, None] != every)

    w = Window.partitionBy("probe_id").orderBy(F.col("sim_key").desc(), F.col("gallery_id"))
    found = first.unionByName(best(routed(bounded, better)))
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# --- links between vectors ------------------------------------------------------


def _units(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return _unit_rows(_matrix(batch.column(name), batch.num_rows))


def _near(left: np.ndarray, right: np.ndarray, max_distance: float, tile_cells: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of unit vectors within the distance, a tile of rows at a time."""
    step = max(1, tile_cells // max(len(right), 1))
    least, rough = np.float32(1 - max_distance - _slack(right.shape[1])), right.astype(np.float32)
    for at in range(0, len(left), step):
        tile = left[at : at + step]
        row, column = np.nonzero(tile.astype(np.float32) @ rough.T >= least)
        near = np.round(1 - _exact(tile, right, row, column), 9) <= max_distance
        yield row[near] + at, column[near]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all pairs ``a, b`` common roots, the smallest places of their groups."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]


def _meeting(rows: DataFrame, vec: str, block_rows: int | None, max_distance: float, work: Callable[..., Iterator[np.ndarray]], prepare: Callable | None = None) -> DataFrame:
    """``a, b`` (a < b) from ``work(near places, asking block, asked block)`` for all blocks of ``rows``; a block also asks itself."""

    def numbered(table: pa.Table) -> pa.Table:
        number = np.full(table.num_rows, TaskContext.get().partitionId())
        table = table.append_column("number", pa.array(number))
        return prepare(table) if prepare else table

    def compare(asking: pa.Table, blocks: Iterable[pa.Table]) -> pa.Table:
        unit, number, found = _units(asking, "vec"), asking["number"][0].as_py(), [np.zeros((2, 0), np.int64)]
        for asked in blocks:
            other = asked["number"][0].as_py()
            # Of two blocks only one asks the other, and all blocks ask about equally many.
            if other == number or (other > number) == ((other + number) % 2 == 0):
                found += work(_near(unit, _units(asked, "vec"), max_distance), asking, asked)
        a, b = np.sort(np.concatenate(found, axis=1), axis=0)
        return pa.table({"a": a, "b": b})

    blocks = in_blocks(rows.select("id", F.col(vec).alias("vec")), "vec", block_rows, numbered)
    return meet(blocks, blocks, compare, "a bigint, b bigint")


def similar_pairs(rows: DataFrame, max_distance: float = 0.4, vec: str = "embedding", cell_rows: int | None = None) -> DataFrame:
    """``a, b`` (a < b) of all rows whose vectors are within a cosine distance; ``rows`` has ``id`` and ``vec``.

    Rows meet in stored blocks of ``cell_rows``, and only close pairs leave the tasks.
    """

    def pairs(near: Iterator, asking: pa.Table, asked: pa.Table) -> Iterator[np.ndarray]:
        ids, other_ids, own = asking["id"].to_numpy(), asked["id"].to_numpy(), asking["number"][0] == asked["number"][0]
        for row, column in near:
            yield np.stack([ids[row], other_ids[column]])[:, (row < column) | (not own)]

    return _meeting(rows, vec, cell_rows, max_distance, pairs)


def similar_links(rows: DataFrame, max_distance: float = 0.4, vec: str = "embedding", cell_rows: int | None = None) -> DataFrame:
    """Like :func:`similar_pairs`, but only as many links as connect the same rows.

    Each block first ties its own rows to groups.  Two blocks then give at most one
    link a group, so a person with very many vectors does not give all pairs.
    """

    def grouped(table: pa.Table) -> pa.Table:
        unit, group = _units(table, "vec"), np.arange(table.num_rows)
        for row, column in _near(unit, unit, max_distance):
            _merge(group, row, column)
        return table.append_column("group", pa.array(group))

    def links(near: Iterator, asking: pa.Table, asked: pa.Table) -> Iterator[np.ndarray]:
        ids, group = asking["id"].to_numpy(), asking["group"].to_numpy()
        root = group
        if asking["number"][0] != asked["number"][0]:
            ids, root = np.concatenate([ids, asked["id"].to_numpy()]), np.arange(len(ids) + asked.num_rows)
            for row, column in near:
                _merge(root, group[row], len(group) + asked["group"].to_numpy()[column])
        tied = np.flatnonzero(root != np.arange(len(root)))
        yield np.stack([ids[tied], ids[root[tied]]])

    return _meeting(rows, vec, cell_rows, max_distance, links, grouped)


# --- decisions on top of the neighbours ---------------------------------------


def nearest(probes: DataFrame, gallery: DataFrame | ShippedGallery, probe_id: str = "vec_id", **kw) -> DataFrame:
    """Best gallery row per probe: probe_id, pred_label, gallery_id, confidence."""
    return top_k_neighbours(probes, gallery, 1, probe_id=probe_id, **kw).select(
        "probe_id", F.col("gallery_label").alias("pred_label"), "gallery_id", F.col("similarity").alias("confidence")
    )


def vote(neighbours: DataFrame, ks=(1, 3, 5)) -> DataFrame:
    """Majority label of the top k neighbours, ties to the smallest label: probe_id, k, pred_label."""
    ks_col = F.array(*[F.lit(int(k)) for k in ks])
    per_k = neighbours.withColumn("k", F.explode(ks_col)).where(F.col("rank") <= F.col("k"))
    counts = per_k.groupBy("probe_id", "k", "gallery_label").agg(F.count(F.lit(1)).alias("votes"))
    return counts.groupBy("probe_id", "k").agg(
        F.max_by("gallery_label", F.struct("votes", (-F.col("gallery_label")).alias("neg"))).alias("pred_label")
    )


def threshold_decision(similarity: str = "similarity", max_distance: float = 0.4):
    """Accept when 1 - similarity <= max_distance (equality accepts)."""
    return (F.lit(1.0) - F.col(similarity)) <= F.lit(max_distance)
