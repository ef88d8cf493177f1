"""Folder readers: files written by the test come back as the input tables."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from vultus.functions import pgm
from vultus.operators import imaging as IM
from vultus.operators import scenes as S
from vultus.sources.folders import read_face_folder, read_scene_folder


def _png(rgb: np.ndarray) -> bytes:
    """A minimal 8-bit RGB PNG of ``rgb`` (h, w, 3)."""

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))
    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_face_folder_round_trip(spark, tmp_path):
    # made-up grey faces, a stray file and an empty file
    rng = np.random.default_rng(4)
    root = tmp_path / "faces" / "batch"
    images = {}
    for n, j in ((1, 1), (1, 2), (2, 10)):
        d = root / f"s{n}"
        d.mkdir(parents=True, exist_ok=True)
        px = rng.integers(0, 256, size=(7, 5), dtype=np.uint8)
        (d / f"{j}.pgm").write_bytes(pgm.encode(px))
        images[f"s{n}/{j}.pgm"] = px
    (root / "README").write_text("not an image")
    (root / "s2" / "3.pgm").write_bytes(b"")
    files = read_face_folder(spark, str(root))
    # the binary file source lists the stray file but skips the empty one
    assert files.count() == 4
    scanned = {r.path.split("batch/")[1]: r for r in IM.scan_images(files, keep_pixels=True).collect()}
    assert set(scanned) == set(images)
    for rel, px in images.items():
        row = scanned[rel]
        assert row.error is None and (row.height, row.width) == px.shape
        assert row.label == int(rel.split("/")[0][1:]) - 1
        assert bytes(row.pixels) == px.tobytes()


def test_scene_folder_round_trip(spark, tmp_path):
    # a made-up colour frame and a file that is not an image
    rgb = np.zeros((6, 4, 3), dtype=np.uint8)
    rgb[..., 0] = 200
    rgb[2:4, 1:3, 1] = 90
    folder = tmp_path / "scenes"
    folder.mkdir()
    (folder / "frame1.png").write_bytes(_png(rgb))
    (folder / "broken.png").write_bytes(b"not a png")
    frames = read_scene_folder(spark, str(folder), camera_id="cam-x")
    rows = {r.path.rsplit("/", 1)[1]: r for r in frames.collect()}
    assert set(rows) == {"frame1.png", "broken.png"}
    assert rows["broken.png"].image is None
    img = rows["frame1.png"].image
    assert (img.height, img.width, img.channels) == (6, 4, 3)
    bgr = np.frombuffer(img.data, dtype=np.uint8).reshape(6, 4, 3)
    assert np.array_equal(bgr, rgb[..., ::-1])
    assert rows["frame1.png"].camera_id == "cam-x"
    scanned = {r.scene_id: r for r in S.scan_scenes(frames).collect()}
    assert scanned[rows["frame1.png"].scene_id].error is None
    assert scanned[rows["broken.png"].scene_id].error == "unreadable"
