"""Photo copies, the condensed gallery, likeness counts and the enrolment stream against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from face_model import LevelModel
from vultus.functions import pgm
from vultus.operators import gallery as G
from vultus.operators import matching as M
from vultus.operators import photo_copies as P
from vultus.plans import gallery_upkeep
from vultus.sources.tables import Tables
from vultus.streaming import enrolment_stream as E


def plain_bits(pixels: np.ndarray) -> int:
    """The fingerprint by exact fractions, pixel by pixel."""
    height, width = pixels.shape
    cells = [[Fraction(0)] * 9 for _ in range(8)]
    share = lambda i, size, cell, n: max(Fraction(0), min(Fraction(i + 1), Fraction((cell + 1) * size, n)) - max(Fraction(i), Fraction(cell * size, n)))
    for r in range(8):
        rows = [(y, share(y, height, r, 8)) for y in range(height)]
        for c in range(9):
            columns = [(x, share(x, width, c, 9)) for x in range(width)]
            cells[r][c] = sum(int(pixels[y, x]) * a * b for y, a in rows if a for x, b in columns if b)
    bits = "".join(str(int(row[c + 1] > row[c])) for row in cells for c in range(8))
    return int(bits, 2)


def test_fingerprints_ignore_size_and_brightness():
    random = np.random.default_rng(1)
    for shape in ((46, 56), (7, 5), (1, 1), (20, 9)):
        pixels = random.integers(0, 200, shape).astype(np.uint8)
        found = P.shade_bits(pixels)
        assert found % 2**64 == plain_bits(pixels)
        assert found == P.shade_bits(pixels + 50) == P.shade_bits(pixels.repeat(2, 0).repeat(2, 1))


@pytest.mark.parametrize("max_bits", [2, 8, 13])
def test_near_fingerprints_equal_comparing_all(spark, max_bits):
    random = np.random.default_rng(3)
    base = random.integers(-(2**63), 2**63 - 1, 40)
    values = {int(b) for b in base} | {0, -1}
    for b in base:
        for n in random.integers(1, 15, 6):
            flip = sum(1 << int(i) for i in random.choice(64, n, replace=False))
            values.add(int(np.int64(b) ^ np.uint64(flip).astype(np.int64)))
    found = {tuple(r) for r in P.near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), max_bits).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_photo_copies_equal_plain_groups(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    decoded = {r["path"]: pgm.decode(bytes(r["content"]))[0] for r in Tables(spark, path).face_files.collect()}
    prints = {p: P.shade_bits(px) % 2**64 for p, px in decoded.items() if px is not None}
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p, a in prints.items():
            least = min(group[q] for q, b in prints.items() if (a ^ b).bit_count() <= 8)
            changed, group[p] = changed or least < group[p], min(least, group[p])
    sizes = Counter(group.values())
    found = {tuple(r) for r in gallery_upkeep.photo_copies(spark, path).collect()}
    assert found == {(p, g, sizes[g]) for p, g in group.items()}


@pytest.mark.parametrize("group_rows", [G.GROUP_ROWS, 7])
def test_exemplars_cover_their_label_and_lie_apart(spark, data_root, group_rows):
    rows = M.enrolled_vectors(Tables(spark, os.path.join(data_root, "sf0.01")).face_vectors).where("exists(embedding, x -> x != 0)")
    found = G.exemplars(rows, 0.4, group_rows).collect()
    again = G.exemplars(rows.repartition(5), 0.4, group_rows).collect()
    assert {(r["vec_id"], r["n_covered"]) for r in found} == {(r["vec_id"], r["n_covered"]) for r in again}
    unit = {r["vec_id"]: (r["label"], np.array(r["embedding"], float) / np.linalg.norm(np.array(r["embedding"], float))) for r in rows.collect()}
    near = lambda a, b: unit[a][0] == unit[b][0] and round(1 - float(unit[a][1] @ unit[b][1]), 9) <= 0.4
    chosen = {r["vec_id"]: r["n_covered"] for r in found}
    assert chosen == {c: sum(near(c, v) for v in unit) for c in chosen} and len(chosen) < len(unit)
    assert all(any(near(v, c) for c in chosen) for v in unit) and not any(near(a, b) for a in chosen for b in chosen if a < b)


def test_condensed_gallery_is_saved_with_its_vectors(spark, data_root, tmp_path):
    found = gallery_upkeep.condensed_gallery(spark, os.path.join(data_root, "odd"), out_dir=str(tmp_path / "out"))
    saved = spark.read.parquet(str(tmp_path / "out/gallery"))
    assert {r[0] for r in saved.select("vec_id").collect()} == {r["vec_id"] for r in found.collect()} and "embedding" in saved.columns


def test_likeness_counts_do_not_depend_on_the_blocks(spark, data_root):
    rows = M.enrolled_vectors(Tables(spark, os.path.join(data_root, "sf0.01")).face_vectors)
    whole, cut = ({tuple(r) for r in G.likeness_levels(rows, n).collect()} for n in (4096, 6))
    assert whole == cut and len(whole) > 50


def test_arriving_photos_are_embedded_once(spark, data_root, tmp_path):
    folder, source, out = os.path.join(data_root, "odd"), str(tmp_path / "files"), str(tmp_path / "out")
    files = Tables(spark, folder).face_files
    rows = files.collect()
    for part in range(3):  # each arrival repeats some files of the one before
        spark.createDataFrame([r for i, r in enumerate(rows) if i % 3 == part or i % 7 == 0], files.schema).coalesce(1).write.mode("append").parquet(source)
        found = E.enrolment_stream(spark, folder, LevelModel, source=source, out_dir=out, max_files_per_trigger=1)
    known = {r[0] for r in Tables(spark, folder).face_vectors.where("model_id = 'embedder_v2'").select("content_hash").collect()}
    photos: dict[tuple, set] = {}
    for r in rows:
        name = re.search(r"/s0*([1-9][0-9]*)/0*[1-9][0-9]*\.pgm$", r["path"])
        if name and pgm.decode(bytes(r["content"]))[0] is not None:
            photos.setdefault((int(name[1]) - 1, hashlib.md5(r["content"]).hexdigest()), set()).add(r["path"])
    assert {tuple(r) for r in found.collect()} == {(*k, len(p), min(p), k[1] in known) for k, p in photos.items()}
    vectors = [r[0] for r in E.stored_vectors(spark, out).select("content_hash").collect()]
    assert len(vectors) == len(set(vectors)) and set(vectors) == {h for _, h in photos if h not in known}
    assert not spark.read.parquet(f"{out}/quarantine").isEmpty()
