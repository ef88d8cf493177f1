"""Batch inference with a supplied face model.

A *model factory* is a picklable callable without arguments.  Every Python
worker calls it once and keeps the model for all its tasks.  A model works on
lists of images, which are NumPy ``uint8`` arrays of any size, (h, w) grey or
(h, w, 3) BGR:

* ``detect(images)`` gives for each image a list of ``(score, (x1, y1, x2, y2), landmarks or None)``
* ``embed(images)`` gives for each image a vector, or None if it has none

Errors of a model are raised: they would otherwise pass for images without faces.
:class:`OnnxEmbedder` wraps an ONNX embedding network.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.functions import kernels as K
from vultus.functions import pgm
from vultus.operators.arrow_map import flat_map_batches
from vultus.operators.scenes import pixels_of, well_formed

BATCH_IMAGES = 64
VECTOR_LENGTH = 512

POINTS = "array<struct<x:double,y:double>>"
EMBED_SCHEMA = (
    "path string, content_hash string, source string, det_score double, "
    f"bbox array<double>, landmarks {POINTS}, embedding array<float>"
)
DETECT_SCHEMA = f"scene_id bigint, det_no int, x1 double, y1 double, x2 double, y2 double, score double, landmarks {POINTS}"


class OnnxEmbedder:
    """Factory of a model that embeds with an ONNX network (NCHW float input, BGR) and finds faces with another model's ``detect``."""

    def __init__(self, model_path: str, detector_factory: Callable[[], object], size: int = 112):
        self.model_path = model_path
        self.detector_factory = detector_factory
        self.size = size

    def __call__(self):
        import onnxruntime as ort

        session = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
        entry, size = session.get_inputs()[0], self.size
        at_once = entry.shape[0] if isinstance(entry.shape[0], int) else BATCH_IMAGES

        class Model:
            detect = staticmethod(self.detector_factory().detect)

            @staticmethod
            def embed(images):
                colour = [K.resize_bilinear(i if i.ndim == 3 else K.grey_to_bgr(i), size, size) for i in images]
                scaled = (np.stack(colour).astype(np.float32).transpose(0, 3, 1, 2) - 127.5) / 128.0
                parts = [session.run(None, {entry.name: scaled[i : i + at_once]})[0] for i in range(0, len(scaled), at_once)]
                return list(np.concatenate(parts).reshape(len(images), -1))

        return Model()


_LOADED: dict[bytes, object] = {}


def _worker_model(factory: bytes):
    """The model of a pickled factory; a worker loads it once and holds one model at a time."""
    if factory not in _LOADED:
        _LOADED.clear()
        _LOADED[factory] = pickle.loads(factory)()
    return _LOADED[factory]


def _map_images(df: DataFrame, factory: Callable[[], object], work: Callable[[object, list[dict]], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``work(model, rows)`` to lists of at most ``BATCH_IMAGES`` rows."""
    pickled = cloudpickle.dumps(factory)

    def run(rows: list[dict]) -> Iterator[dict]:
        for at in range(0, len(rows), BATCH_IMAGES):
            yield from work(_worker_model(pickled), rows[at : at + BATCH_IMAGES])

    return flat_map_batches(df, run, schema)


def _points(landmarks) -> list[dict] | None:
    return None if landmarks is None else [{"x": float(x), "y": float(y)} for x, y in landmarks]


def _crop(image: np.ndarray, box) -> np.ndarray:
    x1, y1, x2, y2 = (max(0, int(v)) for v in box)
    return image[y1:y2, x1:x2]


def embed_faces(model, images: list[np.ndarray], threshold: float = 0.3, vector_length: int = VECTOR_LENGTH) -> Iterator[dict]:
    """Vector of each image's best face, or of the whole image without one, scaled to unit length.

    ``source`` says which: ``detected``, ``fallback``, or ``failed`` with a zero
    vector where the model gives none.
    """
    if not images:
        return
    faces, parts = [], []
    for image, found in zip(images, model.detect(images), strict=True):
        good = [f for f in found if f[0] >= threshold and _crop(image, f[1]).size]
        best = max(good, key=lambda f: f[0], default=None)
        faces.append(best)
        parts.append(image if best is None else _crop(image, best[1]))
    for face, vector in zip(faces, model.embed(parts), strict=True):
        if vector is None:
            yield {"source": "failed", "embedding": [0.0] * vector_length}
            continue
        vector = np.asarray(vector, dtype=np.float64).ravel()
        out = {"source": "fallback", "embedding": (vector / (np.linalg.norm(vector) or 1.0)).astype(np.float32)}
        if face is not None:
            score, box, landmarks = face
            out |= {"source": "detected", "det_score": float(score), "bbox": [float(c) for c in box], "landmarks": _points(landmarks)}
        yield out


def embed_files(
    files: DataFrame,
    model_factory: Callable[[], object],
    threshold: float = 0.3,
    keep_undecodable: bool = False,
    vector_length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Embed every decodable image of a file table (path, content) with the model.

    Output per image: path, content_hash (MD5 of the content) and the columns of
    :func:`embed_faces`.  With ``keep_undecodable`` a file that does not decode
    also gets a row, with source ``failed`` and a zero vector, so a store
    records that it was tried.
    """

    def work(model, rows: list[dict]) -> Iterator[dict]:
        decoded = [pgm.decode(row["content"])[0] for row in rows]
        found = embed_faces(model, [px for px in decoded if px is not None], threshold, vector_length)
        for row, px in zip(rows, decoded, strict=True):
            if px is not None or keep_undecodable:
                vector = next(found) if px is not None else {"source": "failed", "embedding": [0.0] * vector_length}
                yield {"path": row["path"], "content_hash": row["content_hash"], **vector}

    return _map_images(files.select("path", "content", F.md5("content").alias("content_hash")), model_factory, work, EMBED_SCHEMA)


def detect_scenes(frames: DataFrame, model_factory: Callable[[], object]) -> DataFrame:
    """Run the detector over every well-formed scene: zero or more boxes per scene, numbered from left to right.

    The boxes of replayed frames are dropped afterwards, so that no pixels are shuffled.
    """

    def work(model, rows: list[dict]) -> Iterator[dict]:
        for row, found in zip(rows, model.detect([pixels_of(row["image"]) for row in rows]), strict=True):
            for i, (score, box, landmarks) in enumerate(sorted(found, key=lambda f: (f[1][0], f[1][1])), start=1):
                corners = dict(zip(("x1", "y1", "x2", "y2"), map(float, box), strict=True))
                yield {"scene_id": row["scene_id"], "det_no": i, **corners, "score": float(score), "landmarks": _points(landmarks)}

    scenes = frames.where(well_formed()).select("scene_id", "image")
    return _map_images(scenes, model_factory, work, DETECT_SCHEMA).dropDuplicates(["scene_id", "det_no"])
