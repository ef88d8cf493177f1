"""Pixel jobs against independent NumPy computations over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import pixel_reference as R
from oracle import diff_rows
from vultus.plans import image_jobs, ingest, scene_run

FOLDERS = ["sf0.01", "odd"]


def _files(folder):
    return pq.read_table(os.path.join(folder, "face_files.parquet")).to_pylist()


def _decoded(folder):
    """path -> pixels of every decodable file."""
    out = {}
    for row in _files(folder):
        px, err = R.decode(row["content"])
        if err is None:
            out[row["path"]] = px
    return out


def _per_image(folder, fn, columns):
    rows = [fn(path, px) for path, px in _decoded(folder).items()]
    return pd.DataFrame(rows, columns=columns)


def _check(spark, folder, job, expected, key, tol=1e-6):
    actual = job(spark, folder).toPandas()
    problems = diff_rows(actual, expected, key, tol=tol)
    assert not problems, "\n".join(problems)


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_image_folder_scan(spark, folder):
    rows = []
    for row in _files(folder):
        ident = R.image_path(row["path"])
        if ident is None:
            continue
        px, err = R.decode(row["content"])
        if err is None:
            s, ws = R.sums(px)
            rows.append((row["path"], ident[0] - 1, ident[1], px.shape[0], px.shape[1], s, ws, None))
        else:
            rows.append((row["path"], ident[0] - 1, ident[1], None, None, None, None, err))
    cols = ["path", "label", "image_no", "height", "width", "pixel_sum", "pixel_wsum", "error"]
    _check(spark, folder, ingest.image_folder_scan, pd.DataFrame(rows, columns=cols), ["path"])


def test_normalized_pixels(spark, folder):
    rows = []
    for path, px in _decoded(folder).items():
        ident = R.image_path(path)
        if ident is None:
            continue
        v = (px.astype(np.float32) / np.float32(255)).astype(np.float64)
        rows.append((path, ident[0] - 1, px.shape[0], px.shape[1], float(v.sum()), float(v.max())))
    cols = ["path", "label", "height", "width", "value_sum", "value_max"]
    _check(spark, folder, ingest.normalized_pixels, pd.DataFrame(rows, columns=cols), ["path"])


def test_intensity_histogram(spark, folder):
    rows = []
    for path, px in _decoded(folder).items():
        counts = np.bincount(px.ravel(), minlength=256)
        rows += [(path, "before", level, int(counts[level])) for level in range(256)]
    expected = pd.DataFrame(rows, columns=["path", "stage", "level", "count"])
    _check(spark, folder, image_jobs.intensity_histogram, expected, ["path", "stage", "level"])


def test_pixel_histogram(spark, folder):
    values = np.concatenate([px.ravel() for px in _decoded(folder).values()]).astype(np.float64)
    if values.max() > 1:
        values = values / 255.0
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 100
    idx = np.clip(np.floor((values - lo) / w).astype(int), 0, 99)
    idx = np.where((values < lo + idx * w) & (idx > 0), idx - 1, idx)
    idx = np.where((values >= lo + (idx + 1) * w) & (idx < 99), idx + 1, idx)
    counts = np.bincount(idx, minlength=100)
    expected = pd.DataFrame(
        {"bin": np.arange(100), "lower": lo + np.arange(100) * w, "upper": lo + (np.arange(100) + 1) * w, "count": counts}
    )
    _check(spark, folder, image_jobs.pixel_histogram, expected, ["bin"])
    assert counts.sum() == values.size


@pytest.mark.parametrize(
    "job,kernel",
    [
        (image_jobs.equalize_histogram, R.equalize),
        (image_jobs.gaussian_blur, R.gaussian5),
        (image_jobs.median_filter, R.median3),
    ],
)
def test_exact_filters(spark, folder, job, kernel):
    def row(path, px):
        s, ws = R.sums(kernel(px))
        return (path, px.shape[0], px.shape[1], s, ws)

    expected = _per_image(folder, row, ["path", "height", "width", "pixel_sum", "pixel_wsum"])
    _check(spark, folder, job, expected, ["path"])


def test_unsharp_mask(spark, folder):
    expected = _per_image(
        folder, lambda p, px: (p, px.shape[0], px.shape[1], float(R.unsharp(px).mean())), ["path", "height", "width", "mean_value"]
    )
    actual = image_jobs.unsharp_mask(spark, folder).toPandas()
    assert not diff_rows(actual.drop(columns="mean_value"), expected.drop(columns="mean_value"), ["path"])
    merged = actual.merge(expected, on="path")
    assert (merged.mean_value_x - merged.mean_value_y).abs().max() <= 1.0


def test_resize_images(spark, folder):
    expected = _per_image(folder, lambda p, px: (p, 160, 160, float(R.resize_bilinear(px).mean())), ["path", "height", "width", "mean_value"])
    actual = image_jobs.resize_images(spark, folder).toPandas()
    assert not diff_rows(actual.drop(columns="mean_value"), expected.drop(columns="mean_value"), ["path"])
    merged = actual.merge(expected, on="path")
    assert (merged.mean_value_x - merged.mean_value_y).abs().max() <= 1.0


def test_fourier_spectrum(spark, folder):
    def row(path, px):
        s = R.spectrum(px)
        h, w = px.shape
        return (path, h, w, float(s.sum()), float(s.max()), float(s[h // 2, w // 2]))

    expected = _per_image(folder, row, ["path", "height", "width", "spectrum_sum", "spectrum_max", "centre_value"])
    _check(spark, folder, image_jobs.fourier_spectrum, expected, ["path"], tol=1e-6)
    assert np.allclose(expected.centre_value, [20 * np.log(px.astype(float).sum() + 1) for px in _decoded(folder).values()])


def test_filter_bank(spark, folder):
    rows = []
    for path, px in _decoded(folder).items():
        before = float(px.mean())
        for name, fn in (("histogram_eq", R.equalize), ("gaussian", R.gaussian5), ("median", R.median3), ("sharpen", R.unsharp)):
            rows.append((path, name, before, float(fn(px).mean())))
    expected = pd.DataFrame(rows, columns=["path", "filter", "before_mean", "after_mean"])
    actual = image_jobs.filter_bank(spark, folder).toPandas()
    merged = actual.merge(expected, on=["path", "filter"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged.before_mean_x, merged.before_mean_y)
    exact = merged[merged["filter"] != "sharpen"]
    assert np.allclose(exact.after_mean_x, exact.after_mean_y)
    assert (merged.after_mean_x - merged.after_mean_y).abs().max() <= 1.0


def _scenes(folder):
    rows = pq.read_table(os.path.join(folder, "scene_frames.parquet")).to_pylist()
    return {r["scene_id"]: r for r in rows}


def test_scene_scan(spark, folder):
    rows = []
    for sid, r in _scenes(folder).items():
        px = R.frame_pixels(r["image"])
        if px is None:
            rows.append((sid, r["camera_id"], r["captured_at"], None, None, None, None, "unreadable"))
        else:
            rows.append((sid, r["camera_id"], r["captured_at"], *px.shape, int(px.astype(np.int64).sum()), None))
    cols = ["scene_id", "camera_id", "captured_at", "height", "width", "channels", "pixel_sum", "error"]
    _check(spark, folder, scene_run.scene_scan, pd.DataFrame(rows, columns=cols), ["scene_id"])


def test_convert_color(spark, folder):
    rows = []
    for sid, r in _scenes(folder).items():
        px = R.frame_pixels(r["image"])
        if px is None:
            continue
        grey = R.bgr_grey(px) if px.shape[2] == 3 else px[..., 0].astype(np.int64)
        rows.append((sid, px.shape[0], px.shape[1], 1, *R.sums(grey)))
    cols = ["scene_id", "height", "width", "channels", "pixel_sum", "pixel_wsum"]
    _check(spark, folder, scene_run.convert_color, pd.DataFrame(rows, columns=cols), ["scene_id"])


def test_crop_regions(spark, folder):
    scenes = _scenes(folder)
    dets = pd.read_parquet(os.path.join(folder, "detections.parquet"))
    dets = dets[dets.detector == "boxnet_s"].sort_values(["scene_id", "x1", "det_id"])
    dets["face_no"] = dets.groupby("scene_id").cumcount() + 1
    rows = []
    for d in dets.itertuples():
        r = scenes.get(d.scene_id)
        px = None if r is None else R.frame_pixels(r["image"])
        if px is None:
            continue
        h, w = px.shape[:2]
        x1, y1 = max(0, R.trunc(d.x1)), max(0, R.trunc(d.y1))
        x2, y2 = min(w, R.trunc(d.x2)), min(h, R.trunc(d.y2))
        if x2 <= x1 or y2 <= y1:
            continue
        crop = px[y1:y2, x1:x2, :]
        rows.append((d.det_id, d.scene_id, d.face_no, y2 - y1, x2 - x1, px.shape[2], *R.sums(crop)))
    cols = ["det_id", "scene_id", "face_no", "height", "width", "channels", "pixel_sum", "pixel_wsum"]
    _check(spark, folder, scene_run.crop_regions, pd.DataFrame(rows, columns=cols), ["det_id"])


def test_class_exemplars(spark, folder):
    subjects = sorted(pd.read_parquet(os.path.join(folder, "subjects.parquet")).subject_no)
    decoded = _decoded(folder)
    rows = []
    for slot, n in enumerate(subjects, start=1):
        paths = sorted(p for p in decoded if p.endswith(f"/s{n}/1.pgm"))
        if paths:
            px = decoded[paths[0]]
            rows.append((n, slot, (slot - 1) // 5, (slot - 1) % 5, paths[0], px.shape[0], px.shape[1], R.sums(px)[0]))
        else:
            rows.append((n, slot, (slot - 1) // 5, (slot - 1) % 5, None, None, None, None))
    cols = ["subject_no", "slot", "grid_row", "grid_col", "path", "height", "width", "pixel_sum"]
    _check(spark, folder, ingest.class_exemplars, pd.DataFrame(rows, columns=cols), ["subject_no"])


def test_detection_coverage(spark, folder):
    import hashlib

    vectors = pd.read_parquet(os.path.join(folder, "face_vectors.parquet"), columns=["path", "model_id", "content_hash", "source"])
    detected = set(
        zip(*vectors[(vectors.model_id == "embedder_v2") & (vectors.source == "detected")][["path", "content_hash"]].T.values)
    )
    loaded = with_face = 0
    classes = set()
    for row in _files(folder):
        ident = R.image_path(row["path"])
        if ident is None or R.decode(row["content"])[1] is not None:
            continue
        loaded += 1
        classes.add(ident[0])
        if (row["path"], hashlib.md5(row["content"]).hexdigest()) in detected:
            with_face += 1
    expected = pd.DataFrame(
        [(loaded, with_face, len(classes), with_face / loaded if loaded else 0.0)],
        columns=["images_loaded", "with_face", "n_classes", "face_rate"],
    )
    _check(spark, folder, ingest.detection_coverage, expected, ["images_loaded"])


def test_ingest_audit(spark, folder):
    subjects = pd.read_parquet(os.path.join(folder, "subjects.parquet")).subject_no
    files = {r["path"]: r for r in _files(folder)}
    rank = {"ok": 0, "unreadable": 1, "missing_file": 2}
    rows = []
    for n in subjects:
        roots = {p[: p.index(f"/s{n}/")] for p in files if f"/s{n}/" in p and p.count("/") >= 1}
        roots = {r for r in roots if r.count("/") == 3}
        for j in range(1, 11):
            if not roots:
                rows.append((n, j, "missing_folder"))
                continue
            best = "missing_file"
            for root in roots:
                row = files.get(f"{root}/s{n}/{j}.pgm")
                if row is None or row["length"] == 0:
                    status = "missing_file"
                else:
                    status = "ok" if R.decode(row["content"])[1] is None else "unreadable"
                best = min(best, status, key=rank.get)
            rows.append((n, j, best))
    expected = pd.DataFrame(rows, columns=["subject_no", "image_no", "status"])
    _check(spark, folder, ingest.ingest_audit, expected, ["subject_no", "image_no"])


def _some_images(folder, n=6):
    images = sorted(_decoded(folder).items())
    sizes = {}
    for path, px in images:
        sizes.setdefault(px.shape, (path, px))
    picked = list(sizes.values()) + images[:n]
    return dict(picked)


def test_canny_edges_match_loops(spark, folder):
    from vultus.operators import imaging as IM

    picked = _some_images(folder)
    counts = image_jobs.canny_edges(spark, folder).toPandas().set_index("path")
    files = spark.read.parquet(os.path.join(folder, "face_files.parquet"))
    maps = IM.canny_edges(files).toPandas().set_index("path")
    for path, px in picked.items():
        expected = R.canny_loops(px)
        got = np.frombuffer(maps.loc[path, "edges"], dtype=np.uint8).reshape(px.shape) > 0
        assert np.array_equal(got, expected), path
        assert counts.loc[path, "edge_count"] == int(expected.sum()), path


def test_hog_features_match_loops(spark, folder):
    picked = _some_images(folder)
    got = image_jobs.hog_features(spark, folder).toPandas().set_index("path")
    for path, px in picked.items():
        expected = R.hog_loops(px)
        assert got.loc[path, "n_features"] == expected.size, path
        assert np.allclose(np.asarray(got.loc[path, "features"], dtype=np.float64), expected, atol=1e-6), path


def test_clahe_matches_loops(spark, folder):
    from vultus.operators import imaging as IM

    picked = _some_images(folder, n=3)
    files = spark.read.parquet(os.path.join(folder, "face_files.parquet"))
    got = IM.clahe(files).toPandas().set_index("path")
    for path, px in picked.items():
        expected = R.clahe_loops(px)
        out = np.frombuffer(got.loc[path, "pixels"], dtype=np.uint8).reshape(px.shape)
        assert np.array_equal(out, expected), path
