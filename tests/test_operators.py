"""Operators whose results have no SQL statement: brute force, round trips and properties."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import pixel_reference as R
from face_model import LevelModel
from vultus.functions import pgm
from vultus.operators import imaging as IM
from vultus.operators import matching as M
from vultus.operators.inference import detect_scenes
from vultus.plans import identification, image_jobs, scene_synthesis
from vultus.streaming import scene_stream


# --- exact cosine top-k --------------------------------------------------------------


def _vectors(spark, rng, n, dim, id_start, with_labels=True):
    m = rng.normal(size=(n, dim)).astype(np.float32)
    m[0] = 0.0  # a zero vector: similarity 0 to everything
    m[1] = m[2]  # two identical rows: a tie broken by the lower id
    rows = [(id_start + i, int(i % 5), m[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>"), m


def _brute_top_k(probes, pm, gallery, gm, k):
    def unit(x):
        n = np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
        return np.where(n > 0, x / np.where(n > 0, n, 1), 0)

    sims = unit(pm) @ unit(gm).T
    out = []
    for i, pid in enumerate(probes):
        order = sorted(range(len(gallery)), key=lambda j: (-round(sims[i, j], 9), gallery[j]))[:k]
        out += [(pid, r + 1, gallery[j]) for r, j in enumerate(order)]
    return out


@pytest.mark.parametrize("strategy", ["broadcast", "cells"])
def test_top_k_matches_brute_force(spark, strategy):
    rng = np.random.default_rng(7)
    probes, pm = _vectors(spark, rng, 40, 16, 1000)
    gallery, gm = _vectors(spark, rng, 60, 16, 5000)
    got = M.top_k_neighbours(probes, gallery, 5, strategy=strategy, block_rows=7).select("probe_id", "rank", "gallery_id")
    expected = _brute_top_k(list(range(1000, 1040)), pm, list(range(5000, 5060)), gm, 5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_top_k_larger_than_gallery_returns_all(spark):
    rng = np.random.default_rng(3)
    probes, _ = _vectors(spark, rng, 5, 8, 0)
    gallery, _ = _vectors(spark, rng, 3, 8, 100)
    got = M.top_k_neighbours(probes, gallery, 10).groupBy("probe_id").count().collect()
    assert {r["count"] for r in got} == {3}


def test_strategies_agree_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    test, train = identification.held_out(spark, folder)
    a = M.top_k_neighbours(test, train, 5, strategy="broadcast").toPandas()
    b = M.top_k_neighbours(test, train, 5, strategy="cells", block_rows=50).toPandas()
    key = ["probe_id", "rank"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert a[["probe_id", "rank", "gallery_id"]].equals(b[["probe_id", "rank", "gallery_id"]])
    assert np.allclose(a.similarity, b.similarity)


def test_vote_ties_go_to_smallest_label(spark):
    nb = spark.createDataFrame(
        [(1, 1, 10, 4, 0.9), (1, 2, 11, 2, 0.8), (1, 3, 12, 7, 0.7), (2, 1, 13, 3, 0.9), (2, 2, 14, 3, 0.8), (2, 3, 15, 1, 0.7)],
        "probe_id bigint, rank int, gallery_id bigint, gallery_label int, similarity double",
    )
    got = {(r.probe_id, r.k): r.pred_label for r in M.vote(nb, (1, 3)).collect()}
    assert got == {(1, 1): 4, (1, 3): 2, (2, 1): 3, (2, 3): 3}


# --- split ---------------------------------------------------------------------------------


def test_split_is_disjoint_complete_and_partition_free(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = identification.stratified_split(spark, folder).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = identification.stratified_split(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.sort_values("vec_id").reset_index(drop=True).equals(b.sort_values("vec_id").reset_index(drop=True))
    assert a.vec_id.is_unique
    for _, grp in a.groupby("label"):
        n = len(grp)
        assert grp.is_test.sum() == min((3 * n + 5) // 10, n - 1)
        assert sorted(grp.rn) == list(range(1, n + 1))


# --- vectors -------------------------------------------------------------------------------


def test_pca_matches_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = identification.pca_project(spark, folder).toPandas().sort_values("vec_id")
    enrolled = M.enrolled_vectors(spark.read.parquet(os.path.join(folder, "face_vectors.parquet"))).toPandas()
    enrolled = enrolled.sort_values("vec_id")
    x = np.stack(enrolled.embedding.map(np.asarray)).astype(np.float64)
    xc = x - x.mean(axis=0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    comps = vt[:2]
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    proj = xc @ comps.T
    var = s ** 2
    assert np.allclose(got.pc1.to_numpy(), proj[:, 0], atol=1e-6)
    assert np.allclose(got.pc2.to_numpy(), proj[:, 1], atol=1e-6)
    assert np.allclose(got.pc1_pct, 100 * var[0] / var.sum())
    assert np.allclose(got.pc2_pct, 100 * var[1] / var.sum())


# --- image kernels without a fixed result ---------------------------------------------------


def _file_table(spark, images):
    """A face_files-shaped table from made-up grey images (path -> 2-D uint8 array)."""
    ts = dt.datetime(2026, 3, 1)
    rows = [(p, ts, len(pgm.encode(px)), pgm.encode(px)) for p, px in images.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_clahe_keeps_size_and_range(spark):
    rng = np.random.default_rng(2)
    images = {f"file:/data/faces/b/s1/{i}.pgm": rng.integers(0, 256, size=(56, 46), dtype=np.uint8) for i in range(1, 4)}
    images["file:/data/faces/b/s2/1.pgm"] = np.full((56, 46), 77, dtype=np.uint8)
    out = IM.clahe(_file_table(spark, images)).toPandas()
    assert len(out) == 4
    for r in out.itertuples():
        assert (r.height, r.width) == (56, 46)
        assert sum(r.counts_after) == 56 * 46
    assert out.mean_after.between(0, 255).all()


def test_clahe_histogram_before_and_after(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    h = image_jobs.clahe_histogram(spark, folder).groupBy("path", "stage").agg(F.sum("count").alias("n")).toPandas()
    pivot = h.pivot(index="path", columns="stage", values="n")
    assert (pivot["before"] == pivot["after"]).all()


# --- scene synthesis --------------------------------------------------------------------------


def test_plan_is_seeded_and_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = scene_synthesis.plan_scenes(spark, folder).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = scene_synthesis.plan_scenes(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = ["scene_no", "paste_order"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert sorted(a.scene_no.unique()) == list(range(50))
    sizes = a.groupby("scene_no").path.agg(["count", "nunique"])
    assert (sizes["count"] == sizes["nunique"]).all() and sizes["count"].between(1, 10).all()
    assert (a.x >= 0).all() and (a.y >= 0).all() and (a.x <= 800).all() and (a.y <= 800).all()


def test_compose_round_trip(spark):
    # made-up images: a planned paste that nothing covers comes back unchanged
    rng = np.random.default_rng(5)
    a = rng.integers(0, 200, size=(20, 16), dtype=np.uint8)
    b = rng.integers(0, 200, size=(10, 10), dtype=np.uint8)
    files = _file_table(spark, {"file:/x/s1/1.pgm": a, "file:/x/s2/1.pgm": b})
    placements = spark.createDataFrame(
        [(0, 1, "file:/x/s1/1.pgm", 0, 5, 7), (0, 2, "file:/x/s2/1.pgm", 1, 10, 12)],
        "scene_no int, paste_order int, path string, label int, x int, y int",
    )
    row = scene_synthesis.render(placements, files, canvas=64).collect()[0]
    img = np.frombuffer(row["data"], dtype=np.uint8).reshape(64, 64, 3)
    expected = np.full((64, 64), 255, dtype=np.uint8)
    expected[7:27, 5:21] = a
    expected[12:22, 10:20] = b
    assert np.array_equal(img[..., 0], expected) and np.array_equal(img[..., 2], expected)


# --- streams -------------------------------------------------------------------------------------


def test_stream_resumes_and_equals_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    frames = pq.read_table(os.path.join(folder, "scene_frames.parquet"))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    order = np.argsort(frames.column("ingested_at").to_numpy())
    parts = np.array_split(order, 4)
    out = str(tmp_path / "scenes")
    for i, part in enumerate(parts):
        pq.write_table(frames.take(part), str(arrivals / f"part-{i}.parquet"))
        if i % 2 == 1:
            # a stop and restart: the next run resumes from the checkpoint
            scene_stream.scene_ingest_stream(spark, folder, source=str(arrivals), out_dir=out, max_files_per_trigger=1)
    streamed = scene_stream.scene_ingest_stream(spark, folder, source=str(arrivals), out_dir=out).toPandas()
    batch = frames.to_pandas().groupby("scene_id").agg(
        n_copies=("scene_id", "size"), ingested_at=("ingested_at", "min"), camera_id=("camera_id", "first")
    )
    got = streamed.set_index("scene_id").sort_index()
    assert (got.n_copies == batch.n_copies.sort_index()).all()
    assert list(got.camera_id) == list(batch.camera_id.sort_index())


def test_stream_identify_equals_batch(spark, data_root, tmp_path):
    from vultus.plans import scene_run

    folder = os.path.join(data_root, "odd")
    frames = pq.read_table(os.path.join(folder, "scene_frames.parquet"))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    out = str(tmp_path / "ident")
    for i, part in enumerate(np.array_split(np.arange(frames.num_rows), 3)):
        pq.write_table(frames.take(part), str(arrivals / f"part-{i}.parquet"))
        streamed = scene_stream.stream_identify(spark, folder, source=str(arrivals), out_dir=out, max_files_per_trigger=1)
    got = streamed.toPandas().sort_values(["scene_id", "face_no"]).reset_index(drop=True)
    want = scene_run.identify_scenes(spark, folder, out_dir=str(tmp_path / "batch")).toPandas()
    want = want[got.columns].sort_values(["scene_id", "face_no"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    roster = scene_stream.read_rosters(spark, out).toPandas().sort_values(["camera_id", "position"]).reset_index(drop=True)
    batch_roster = scene_run.latest_roster(spark, folder, out_dir=str(tmp_path / "roster")).toPandas()
    batch_roster = batch_roster[roster.columns].sort_values(["camera_id", "position"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(roster, batch_roster, check_dtype=False)



# --- inference around a supplied model -------------------------------------------------------


def test_detected_boxes_of_replayed_frames_count_once(spark):
    # a made-up white frame with a dark square standing in for a face
    img = np.full((40, 60, 3), 255, dtype=np.uint8)
    img[5:15, 4:14] = 30
    frame = (1, {"height": 40, "width": 60, "channels": 3, "data": img.tobytes()})
    frames = spark.createDataFrame([frame, frame], "scene_id bigint, image struct<height:int,width:int,channels:int,data:binary>")
    assert [(r.det_no, r.x1, r.y1, r.x2, r.y2) for r in detect_scenes(frames, LevelModel).collect()] == [(1, 4, 5, 14, 15)]


def test_annotation_draws_green_boxes(spark):
    from vultus.plans import scene_synthesis as SS

    # a made-up grey frame with one box and no landmarks
    img = np.full((30, 30, 3), 100, dtype=np.uint8)
    frames = spark.createDataFrame(
        [(7, {"height": 30, "width": 30, "channels": 3, "data": img.tobytes()})],
        "scene_id bigint, image struct<height:int,width:int,channels:int,data:binary>",
    )
    dets = spark.createDataFrame([], "scene_id bigint, landmarks array<struct<x:double,y:double>>")
    ident = spark.createDataFrame(
        [(7, 1, "Face_1", 5, 6, 20, 25, "s3")],
        "scene_id bigint, face_no int, face_label string, x1 int, y1 int, x2 int, y2 int, identity string",
    )
    row = SS.annotate(frames, dets, ident).collect()[0]
    out = np.frombuffer(row.image.data, dtype=np.uint8).reshape(30, 30, 3)
    ring = np.zeros((30, 30), dtype=bool)
    ring[6:25, 5:20] = True
    ring[8:23, 7:18] = False
    assert (out[ring] == SS.GREEN).all()
    assert (out[~ring] == 100).all()
    assert row.captions == ["s3"]


# --- stores and exports ----------------------------------------------------------------------


def test_report_export_writes_csv_and_overwrites(spark, data_root, tmp_path):
    from vultus.plans import reports

    folder = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "reports")
    first = reports.report_export(spark, folder, out_dir=out).toPandas()
    reports.report_export(spark, folder, out_dir=out)
    files = [f for f in os.listdir(f"{out}/performance_metrics") if f.endswith(".csv")]
    assert len(files) == 1
    written = pd.read_csv(os.path.join(out, "performance_metrics", files[0]))
    assert list(written.columns) == list(first.columns)
    assert len(written) == len(first)
    tuning = [f for f in os.listdir(f"{out}/before_after_tuning") if f.endswith(".csv")]
    assert len(tuning) == 1
    assert list(pd.read_csv(os.path.join(out, "before_after_tuning", tuning[0])).columns) == [
        "run_id", "variant", "accuracy", "f1_macro", "note"
    ]


def test_run_ids_ignore_the_session_time_zone(spark, data_root, tmp_path):
    from vultus.plans import scene_run

    folder = os.path.join(data_root, "sf0.01")
    utc = scene_run.run_outputs(spark, folder, out_dir=str(tmp_path / "a")).select("scene_id", "run_id").toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = scene_run.run_outputs(spark, folder, out_dir=str(tmp_path / "b")).select("scene_id", "run_id").toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    key = ["scene_id", "run_id"]
    assert utc.sort_values(key).reset_index(drop=True).equals(local.sort_values(key).reset_index(drop=True))
    stamp = scene_run.run_stamp(dt.datetime(2026, 4, 26, 5, 5, 59, tzinfo=dt.timezone.utc))
    assert stamp == "20260426_050559"


def test_grouped_position_splits_hot_groups(spark):
    from pyspark.sql import Window

    from vultus.operators.ranking import grouped_position

    # made-up boxes: scene 1 is hot (many boxes, repeated x1 values), the others small
    rng = np.random.default_rng(8)
    rows = [(1, int(i), float(rng.integers(0, 20))) for i in range(300)]
    rows += [(s, 1000 + s * 10 + j, float(rng.integers(0, 5))) for s in range(2, 6) for j in range(4)]
    df = spark.createDataFrame(rows, "scene_id bigint, det_id bigint, x1 double").repartition(7)
    order = [F.col("x1"), F.col("det_id")]
    got = grouped_position(df, ["scene_id"], order, "face_no", max_group_rows=50).toPandas()
    want = df.withColumn("face_no", F.row_number().over(Window.partitionBy("scene_id").orderBy(*order))).toPandas()
    key = ["scene_id", "det_id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert (got.face_no.to_numpy() == want.face_no.to_numpy()).all()


def test_crops_of_a_scene_split_over_chunks_are_complete(spark):
    from vultus.operators import scenes as S

    # a made-up frame with 9 boxes, cut in chunks of 2 boxes per task
    img = (np.arange(20 * 30 * 3) % 251).astype(np.uint8).reshape(20, 30, 3)
    frames = spark.createDataFrame(
        [(1, {"height": 20, "width": 30, "channels": 3, "data": img.tobytes()})],
        "scene_id bigint, image struct<height:int,width:int,channels:int,data:binary>",
    )
    boxes = [(10 + i, 1, "boxnet_s", float(i * 3), 2.0, float(i * 3 + 3), 9.0) for i in range(9)]
    dets = spark.createDataFrame(boxes, "det_id bigint, scene_id bigint, detector string, x1 double, y1 double, x2 double, y2 double")
    got = {r.det_id: r for r in S.crop_regions(frames, dets, boxes_per_task=2, keep_pixels=True).collect()}
    assert sorted(got) == [10 + i for i in range(9)]
    for i in range(9):
        r = got[10 + i]
        assert r.face_no == i + 1
        assert bytes(r.pixels) == np.ascontiguousarray(img[2:9, i * 3 : i * 3 + 3]).tobytes()


def test_split_numbering_of_a_large_class_matches_a_window(spark):
    from decimal import Decimal

    from pyspark.sql import Window

    # made-up keys: one class of 20,000 rows spread over many hash ranges, plus small classes
    rows = [(i, 0) for i in range(20_000)] + [(100_000 + i, 1 + i % 3) for i in range(7)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int")
    got = M.stratified_split(df).toPandas().sort_values("vec_id").reset_index(drop=True)
    key = F.md5(F.concat(F.lit("42:"), F.col("vec_id").cast("string")))
    w = Window.partitionBy("label").orderBy(key, "vec_id")
    plain = df.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("label")))
    want = plain.toPandas().sort_values("vec_id").reset_index(drop=True)
    assert (got.rn.to_numpy() == want.rn.to_numpy()).all()
    n_test = want.n.map(lambda n: min(int((Decimal("0.3") * n + Decimal("0.5")) // 1), n - 1))
    assert (got.is_test.to_numpy() == (want.rn <= n_test).to_numpy()).all()
