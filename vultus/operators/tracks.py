"""Faces followed from scene to scene of a camera."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.operators import scenes as S
from vultus.operators.pivot_cells import unit_rows
from vultus.operators.ranking import grouped_position
from vultus.session import ensure_checkpoint_dir, ship_package


def scenes_in_order(scenes: DataFrame) -> DataFrame:
    """``scenes(scene_id, camera_id, captured_at)`` with ``place``, counted from 1 along each camera."""
    return grouped_position(scenes, ["camera_id"], ["captured_at", "scene_id"], "place")


def best_pairing(gain: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows and columns, each in one pair at most, with the greatest sum of gains; gains of 0 or less are never taken.

    Shortest augmenting paths: rows enter one by one, and partners move along the
    path that costs the sum least.
    """
    if gain.shape[0] > gain.shape[1]:
        return [(r, c) for c, r in best_pairing(gain.T)]
    rows, columns = gain.shape
    cost = -np.maximum(gain, 0)
    row_price, column_price = np.zeros(rows), np.zeros(columns + 1)
    partner = np.full(columns + 1, -1)  # the last column stands for the row that enters
    for row in range(rows):
        partner[columns], at = row, columns
        least, before, done = np.full(columns, np.inf), np.full(columns, columns), np.zeros(columns + 1, bool)
        while partner[at] >= 0:
            done[at] = True
            open_columns = np.flatnonzero(~done[:-1])
            reached = cost[partner[at], open_columns] - row_price[partner[at]] - column_price[open_columns]
            shorter = reached < least[open_columns]
            least[open_columns[shorter]], before[open_columns[shorter]] = reached[shorter], at
            following = open_columns[np.argmin(least[open_columns])]
            step = least[following]
            row_price[partner[done]] += step
            column_price[done] -= step
            least[open_columns] -= step
            at = following
        while at != columns:
            partner[at] = partner[before[at]]
            at = before[at]
    return [(int(r), c) for c, r in enumerate(partner[:-1]) if r >= 0 and gain[r, c] > 0]


def paired_faces(faces: DataFrame, min_similarity: float) -> DataFrame:
    """``det_id, previous``: faces paired one to one with those of the camera's scene before, for the greatest sum of similarities.

    ``faces`` has ``camera_id, place, det_id, embedding``.
    """
    ship_package(faces.sparkSession)
    gathered = faces.groupBy("camera_id", "place").agg(F.sort_array(F.collect_list(F.struct("det_id", "embedding"))).alias("faces"))  # a scene's faces
    before = gathered.select("camera_id", (F.col("place") + 1).alias("place"), F.col("faces").alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            now, previous = [], []
            sides = []
            for name in ("faces", "earlier"):
                lists = batch.column(name)
                held = lists.flatten()
                ids, vectors = held.field("det_id").to_numpy(), held.field("embedding")
                unit = unit_rows(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)) if len(ids) else np.zeros((0, 1))
                sides.append((ids, unit, np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)))
            (ids, unit, ends), (old_ids, old_unit, old_ends) = sides
            for i in range(batch.num_rows):
                new, old = slice(ends[i], ends[i + 1]), slice(old_ends[i], old_ends[i + 1])
                likeness = np.round(unit[new] @ old_unit[old].T, 9)
                for r, c in best_pairing(np.where(likeness >= min_similarity, likeness, 0)):
                    now.append(ids[new][r])
                    previous.append(old_ids[old][c])
            yield pa.RecordBatch.from_pydict({"det_id": pa.array(now, pa.int64()), "previous": pa.array(previous, pa.int64())})

    return gathered.join(before, ["camera_id", "place"]).select("faces", "earlier").mapInArrow(run, "det_id long, previous long")


def chained(links: DataFrame) -> DataFrame:
    """``det_id, track_id, position``: for everything that has a ``previous``, the first of its chain and its place in it, from 1.

    Every pass doubles the distance known, so a chain of a thousand takes ten.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.select("det_id", F.col("previous").alias("track_id"), F.lit(2).cast("long").alias("position")).checkpoint()
    while True:
        known = now.select(F.col("det_id").alias("track_id"), F.col("track_id").alias("further"), (F.col("position") - 1).alias("more"))
        moved = now.join(known, "track_id", "left").checkpoint()
        if moved.where("further is not null").isEmpty():
            return now
        now = moved.select("det_id", F.coalesce("further", "track_id").alias("track_id"), (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"))


def face_tracks(frames: DataFrame, dets: DataFrame, face_vectors: DataFrame, min_similarity: float = S.MIN_SIMILARITY, detector: str = S.DEFAULT_DETECTOR) -> DataFrame:
    """Every face with a vector, the first face of its track and its position along it.

    Replayed frames count once and late ones at their time of capture.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    timed = frames.where(F.col("captured_at").isNotNull())
    own = dets.where(F.col("detector") == detector)
    boxes = S.clamp_boxes(own, S.scene_sizes(timed), "inner").where("box_status = 'ok'").select("scene_id", "det_id")
    vectors = S.crop_vector_per_detection(face_vectors.join(own.select("det_id"), "det_id", "left_semi")).where("valid")
    found = boxes.join(vectors.select("det_id", "embedding"), "det_id").checkpoint()
    scenes = S.distinct_scenes(timed.where(S.has_image()), "camera_id", "captured_at").join(found.select("scene_id").distinct(), "scene_id")
    faces = found.join(scenes_in_order(scenes), "scene_id")
    tracks = chained(paired_faces(faces, min_similarity))
    return faces.select("det_id", "camera_id", "scene_id").join(tracks, "det_id", "left").select(
        "det_id", "camera_id", "scene_id", F.coalesce("track_id", "det_id").alias("track_id"), F.coalesce("position", F.lit(1)).cast("int").alias("position")
    )
