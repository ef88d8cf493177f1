"""People followed through scenes: one box per face, and tracks along each camera."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vultus.operators import overlaps, tracks
from vultus.operators import scenes as S
from vultus.sources.tables import Tables


def merged_detections(spark: SparkSession, folder: str, min_overlap: float = 0.5) -> DataFrame:
    """One box per face where several detectors, or one detector twice, report the same face.

    Counts of faces taken from raw detections are too high where two detectors ran.
    """
    return overlaps.merge_detections(Tables(spark, folder).detections, min_overlap)


def face_tracks(spark: SparkSession, folder: str, min_similarity: float = S.MIN_SIMILARITY) -> DataFrame:
    """Every person's way through the successive scenes of a camera, without the gallery.

    Shows how long someone stayed in view, also if nobody knows them.
    """
    t = Tables(spark, folder)
    return tracks.face_tracks(t.scene_frames, t.detections, t.face_vectors, min_similarity)
