"""Merged detections, face tracks and presence sessions against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vultus.operators import overlaps, tracks
from vultus.plans import following
from vultus.sources.tables import Tables
from vultus.streaming import presence_stream


def test_greedy_merging_equals_a_loop(spark):
    """Boxes of all sizes, many on cell borders, repeated boxes, empty and unbounded ones, and chains of overlaps."""
    random = np.random.default_rng(4)
    boxes = []
    for i in range(400):
        x, y = random.integers(-40, 40, 2) * 2.0
        w, h = 2.0 ** random.integers(0, 7, 2) * random.choice([1, 1, 1.3])
        boxes.append([i, i % 4, f"d{i % 3}", *map(float, (x, y, x + w, y + h)), float(random.choice([0.2, 0.5, 0.9, np.nan]))])
    boxes += [[400, 0, "d0", 0.0, 0.0, 0.0, 5.0, 0.9], [401, 0, "d0", 0.0, 0.0, float("inf"), 5.0, 0.9], [402, 0, "d0", float("nan"), 0.0, 3.0, 5.0, 0.9]]
    boxes += [[500 + i, 9, "d0", i * 2.0, 0.0, i * 2.0 + 9.0, 10.0, 1 - i / 100] for i in range(12)]

    def shared(a, b):
        if not all(np.isfinite([x[5] - x[3], x[6] - x[4]]).all() and x[5] > x[3] and x[6] > x[4] for x in (a, b)):
            return 0.0
        both = max(min(a[5], b[5]) - max(a[3], b[3]), 0) * max(min(a[6], b[6]) - max(a[4], b[4]), 0)
        return round(both / ((a[5] - a[3]) * (a[6] - a[4]) + (b[5] - b[3]) * (b[6] - b[4]) - both), 9)

    table = spark.createDataFrame(boxes, "det_id long, scene_id long, detector string, x1 double, y1 double, x2 double, y2 double, score double")
    for least in (0.5, 0.2):
        kept: dict[int, list] = {}
        for box in sorted(boxes, key=lambda b: (np.isnan(b[7]), 0 if np.isnan(b[7]) else -b[7], b[0])):
            into = next((k for k in kept.values() if k[0][1] == box[1] and shared(k[0], box) >= least), None)
            if into is None:
                kept[box[0]] = [box]
            else:
                into.append(box)
        found = overlaps.merge_detections(table.repartition(5), least)
        assert {r["det_id"]: (r["n_boxes"], r["n_detectors"]) for r in found.collect()} == {i: (len(k), len({b[2] for b in k})) for i, k in kept.items()}
        again = overlaps.merge_detections(found.withColumn("detector", F.lit("d")), least)
        assert again.where("n_boxes > 1").isEmpty() and again.count() == len(kept)


def test_best_pairing_equals_trying_all():
    random = np.random.default_rng(7)
    for _ in range(300):
        shape = random.integers(1, 6, 2)
        gain = np.where(random.random(shape) < 0.7, random.integers(-2, 9, shape) / 8, 0.0)
        pairs = tracks.best_pairing(gain)
        assert len({r for r, _ in pairs}) == len({c for _, c in pairs}) == len(pairs) and all(gain[r, c] > 0 for r, c in pairs)
        wide = np.maximum(gain if shape[0] <= shape[1] else gain.T, 0)
        best = max(sum(wide[r, c] for r, c in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
        assert sum(gain[r, c] for r, c in pairs) == pytest.approx(best)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tracks_are_chains_of_best_pairings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    t = Tables(spark, path)
    found = {r["det_id"]: r for r in following.face_tracks(spark, path).collect()}
    vectors = {}
    for r in t.face_vectors.where("det_id is not null and model_id = 'embedder_v2'").orderBy(F.desc("vec_id")).collect():
        vectors[r["det_id"]] = r["embedding"]
    scenes = {r["scene_id"]: r for r in t.scene_frames.where("image is not null and captured_at is not null").select("scene_id", "camera_id", "captured_at", "image.height", "image.width").collect()}
    faces: dict[int, list[int]] = {}
    for d in t.detections.where("detector = 'boxnet_s'").collect():
        scene, v = scenes.get(d["scene_id"]), vectors.get(d["det_id"])
        if scene and v is not None and len(v) == 512 and all(x is not None and np.isfinite(x) for x in v):
            if min(scene["width"], int(d["x2"])) > max(0, int(d["x1"])) and min(scene["height"], int(d["y2"])) > max(0, int(d["y1"])):
                faces.setdefault(d["scene_id"], []).append(d["det_id"])
    assert set(found) == {d for ds in faces.values() for d in ds}
    likeness = lambda a, b: round(float(np.dot(vectors[a], vectors[b])) / max(np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b]), 1e-300), 9)
    cameras: dict[str, list] = {}
    for s in sorted(faces, key=lambda s: (scenes[s]["captured_at"], s)):
        cameras.setdefault(scenes[s]["camera_id"], []).append(s)
    for ordered in cameras.values():
        for before, now in zip([None, *ordered], ordered):
            old, total = faces.get(before, []), 0.0
            last = {found[d]["track_id"]: d for d in old}
            for d in faces[now]:
                previous = last.get(found[d]["track_id"])
                if previous is None:
                    assert (found[d]["track_id"], found[d]["position"]) == (d, 1)
                else:
                    assert found[d]["position"] == found[previous]["position"] + 1 and likeness(d, previous) >= 0.3
                    total += likeness(d, previous)
            allowed = np.array([[max(likeness(a, b), 0) if likeness(a, b) >= 0.3 else 0 for b in old] for a in faces[now]]).reshape(len(faces[now]), len(old))
            allowed = allowed if allowed.shape[0] <= allowed.shape[1] else allowed.T
            best = max((sum(allowed[r, c] for r, c in enumerate(p)) for p in permutations(range(allowed.shape[1]), allowed.shape[0])), default=0)
            assert total == pytest.approx(best, abs=1e-6)


def test_long_tracks_are_followed_to_their_end(spark):
    links = [(i, i - 1) for i in range(1, 100)] + [(i, i - 3) for i in range(203, 260)]
    found = {r["det_id"]: (r["track_id"], r["position"]) for r in tracks.chained(spark.createDataFrame(links, "det_id long, previous long")).collect()}
    assert all(found[i] == (0, i + 1) for i in range(1, 100))
    assert all(found[i] == (200 + (i - 200) % 3, (i - 200) // 3 + 1) for i in range(203, 260))


def test_a_stopped_stream_and_late_frames_give_the_same_sessions(spark, data_root, tmp_path):
    folder, source, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "frames"), str(tmp_path / "out")
    frames = Tables(spark, folder).scene_frames.withColumn("part", F.pmod(F.xxhash64("scene_id", "ingested_at"), F.lit(3)))
    for part in range(3):  # earlier scenes arrive in later files too, and one file comes twice
        frames.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        if part == 1:
            frames.where("part = 0").drop("part").coalesce(1).write.mode("append").parquet(source)
        stopped = presence_stream.presence_sessions(spark, folder, source, out, max_files_per_trigger=1)
    whole = presence_stream.presence_sessions(spark, folder, out_dir=str(tmp_path / "whole"))
    assert {tuple(r) for r in stopped.collect()} == {tuple(r) for r in whole.collect()}


def test_sessions_end_when_the_camera_sees_others(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 8, minute)
    seen = [(1, "c", at(0), [5]), (2, "c", at(1), [5, 6]), (4, "c", at(2), []), (3, "c", at(3), [5]), (9, "d", at(0), [5])]
    found = presence_stream.sessions(spark.createDataFrame(seen, presence_stream.SIGHTING_SCHEMA)).collect()
    assert {(r["camera_id"], r["subject_no"], r["first_scene_id"], r["n_scenes"], r["left_at"] and r["left_at"].minute) for r in found} == {
        ("c", 5, 1, 2, 2), ("c", 6, 2, 1, 2), ("c", 5, 3, 1, None), ("d", 5, 9, 1, None)
    }
