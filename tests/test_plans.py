"""Physical plans: Python only where pixels or matrices need it, pixels never shuffled for ranking."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from vultus.operators import matching as M
from vultus.operators import scenes as S
from vultus.plans import identification, reports, scene_run
from vultus.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsIn")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        identification.stratified_split,
        reports.evaluate_model,
        reports.classification_report,
        reports.review_samples,
        scene_run.best_detection,
        scene_run.number_faces,
        scene_run.box_clamp,
        scene_run.landmark_table,
        identification.l2_normalize,
    ],
)
def test_relational_jobs_stay_in_the_jvm(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_identification_reads_frame_sizes_not_pixels(spark, folder):
    t = Tables(spark, folder)
    plan = _plan(S.identify_scene_faces(t.scene_frames, t.detections, t.face_vectors))
    frame_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "image" in line]
    assert frame_scans
    assert all("data" not in line.split("ReadSchema")[1] for line in frame_scans)


def _shuffled(df) -> list[str]:
    """Types of the rows that ``df`` moves between tasks."""
    nodes, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            found.append(node.schema().catalogString())
    return found


def test_only_readers_of_crop_vectors_move_them(spark, folder):
    crops = S.crop_vector_per_detection(Tables(spark, folder).face_vectors)
    assert ["array<float>" in x for x in _shuffled(crops)] == [True]
    assert ["array<float>" in x for x in _shuffled(crops.select("det_id", "valid"))] == [False]


def test_broadcast_top_k_does_not_shuffle_large_probe_inputs(spark, folder, tmp_path):
    t = Tables(spark, folder)
    n = 2 * spark.sparkContext.defaultParallelism
    stored = str(tmp_path / "probes")
    M.crop_vectors(t.face_vectors).where("valid").select("vec_id", "embedding").repartition(n).write.parquet(stored)
    probes = spark.read.parquet(stored)
    assert probes.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = _plan(M.top_k_neighbours(probes, M.enrolled_vectors(t.face_vectors), 5, strategy="broadcast"))
    assert "MapInArrow" in plan
    assert "Exchange" not in plan


def test_probes_are_spread_only_on_request(spark, folder):
    t = Tables(spark, folder)
    probes = M.crop_vectors(t.face_vectors).where("valid")
    plan = _plan(M.top_k_neighbours(probes, M.enrolled_vectors(t.face_vectors), 5, strategy="broadcast"))
    assert "Exchange" not in plan
    spark.conf.set("spark.vultus.pythonPartitions", "8")
    try:
        plan = _plan(M.top_k_neighbours(probes, M.enrolled_vectors(t.face_vectors), 5, strategy="broadcast"))
    finally:
        spark.conf.unset("spark.vultus.pythonPartitions")
    assert "RoundRobinPartitioning" in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_scans_prune_columns_and_push_filters(spark, folder):
    plan = _plan(scene_run.best_detection(spark, folder))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "landmarks" not in scan and "detected_at" not in scan
    assert "PushedFilters" in plan and "score" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0]


def test_streams_cache_no_pixels(spark, data_root):
    plan = _plan(S.without_pixels(Tables(spark, os.path.join(data_root, "sf0.001")).scene_frames))
    assert "height" in plan and "data:binary" not in plan


def test_a_shipped_gallery_gives_the_same_neighbours(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    gallery = M.enrolled_vectors(t.face_vectors)
    probes = M.crop_vectors(t.face_vectors).where("valid")
    shipped = M.ship_gallery(gallery)
    assert isinstance(shipped, M.ShippedGallery) and M.ship_gallery(gallery, 10) is gallery
    assert set(M.top_k_neighbours(probes, shipped, 3).collect()) == set(M.top_k_neighbours(probes, gallery, 3).collect())
