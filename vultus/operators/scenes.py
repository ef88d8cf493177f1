"""Scene-frame and detection operators.

Scene frames carry their pixels in an ``image`` struct (height, width,
channels, row-major bytes; BGR when 3 channels).  Detection rows are small,
so numbering, clamping and ranking are plain DataFrame expressions; pixels are
only touched in Arrow maps, with every box of a scene gathered first so that
a frame is never copied once per box.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.functions import kernels as K
from vultus.operators import matching as M
from vultus.operators.arrow_map import flat_map_rows
from vultus.operators.ranking import grouped_position

DEFAULT_DETECTOR = "boxnet_s"
FACE_THRESHOLD = 0.3
MIN_SIMILARITY = 0.3


# --- scenes --------------------------------------------------------------------


def distinct_scenes(frames: DataFrame, *cols: str) -> DataFrame:
    """One row per scene_id (replayed frames are identical copies)."""
    keep = ["scene_id", *[c for c in cols if c != "scene_id"]]
    return frames.select(*keep).dropDuplicates(["scene_id"])


def first_copies(frames: DataFrame, store: str) -> DataFrame:
    """``frames``, as read from files, without the replayed copies of any scene and without shuffling pixels.

    Scenes that arrived more than once are few.  They are written to ``store``
    with the place of their first copy, so that Spark knows their size and can
    send them to the frames instead of the frames to them.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = frames.withColumn("_place", place)
    copies = placed.groupBy(F.col("scene_id").alias("_scene")).agg(F.min("_place").alias("_first"), F.count("*").alias("n"))
    copies.where("n > 1").drop("n").write.mode("overwrite").parquet(store)
    repeated = frames.sparkSession.read.parquet(store)
    found = placed.join(repeated, F.col("scene_id").eqNullSafe(F.col("_scene")), "left")
    return found.where("_first is null or _place = _first").select(*frames.columns)


def with_marks(frames: DataFrame, marks: DataFrame, store: str | None, how: str = "inner") -> DataFrame:
    """``frames`` joined with ``marks``, the small rows that say what to cut out of a scene or draw on it.

    With a ``store`` the marks are written there first.  Spark then knows their
    size and, if they are small, sends them to the frames and shuffles no pixels.
    """
    if store is not None:
        marks.write.mode("overwrite").parquet(store)
        marks = frames.sparkSession.read.schema(marks.schema).parquet(store)
    return frames.join(marks, "scene_id", how)


def has_image(image: str = "image"):
    """The frame has an image (an unreadable frame has a null one).

    Tested on the image's height rather than on the whole struct: a Parquet
    scan then reads one small field, where a null test on the struct alone
    would read every pixel byte.  An image without a height cannot be sized
    or cropped, so it counts as absent.
    """
    return F.col(f"{image}.height").isNotNull()


def without_pixels(frames: DataFrame) -> DataFrame:
    """What naming faces needs of frames: ids, times and image sizes, but no pixels."""
    size = F.struct("image.height", "image.width").alias("image")
    return frames.select("scene_id", "camera_id", "captured_at", size)


def scene_sizes(frames: DataFrame) -> DataFrame:
    """scene_id, height, width of every distinct scene with a non-null image (no pixels read)."""
    return distinct_scenes(
        frames.where(has_image()).select(
            "scene_id", F.col("image.height").alias("height"), F.col("image.width").alias("width")
        ),
        "height",
        "width",
    )


def well_formed(image: str = "image"):
    """Image present and its data length equals height x width x channels."""
    i = F.col(image)
    return i.isNotNull() & (
        F.length(i["data"]) == i["height"].cast("bigint") * i["width"].cast("bigint") * i["channels"].cast("bigint")
    )


def pixels_of(row_image: dict) -> np.ndarray:
    """An image struct as an array: (h, w) grey or (h, w, channels)."""
    h, w, c = row_image["height"], row_image["width"], row_image["channels"]
    arr = np.frombuffer(row_image["data"], dtype=np.uint8)
    return arr.reshape(h, w, c) if c > 1 else arr.reshape(h, w)


def _sums(px: np.ndarray) -> tuple[int, int]:
    flat = px.ravel().astype(np.int64)
    return int(flat.sum()), int(flat @ np.arange(1, flat.size + 1, dtype=np.int64))


def scan_scenes(frames: DataFrame, keep_pixels: bool = False) -> DataFrame:
    """Size and byte sum of every frame; malformed or missing images are error rows."""
    scenes = frames.select("scene_id", "camera_id", "captured_at", "image")
    pix = ", image struct<height:int,width:int,channels:int,data:binary>" if keep_pixels else ""
    schema = (
        "scene_id bigint, camera_id string, captured_at timestamp, height int, width int, channels int, "
        f"pixel_sum bigint, error string{pix}"
    )
    flagged = scenes.withColumn("_ok", well_formed())

    def fn(row):
        out = {"scene_id": row["scene_id"], "camera_id": row["camera_id"], "captured_at": row["captured_at"]}
        img = row["image"]
        if row["_ok"]:
            out.update(
                height=img["height"],
                width=img["width"],
                channels=img["channels"],
                pixel_sum=int(np.frombuffer(img["data"], dtype=np.uint8).astype(np.int64).sum()),
            )
            if keep_pixels:
                out["image"] = img
        else:
            out["error"] = "unreadable"
        yield out

    return flat_map_rows(flagged, fn, schema)


def convert_color(frames: DataFrame) -> DataFrame:
    """Grey version of every well-formed scene: BGR to grey, grey unchanged, with pixel sums.

    Replayed frames are converted too and dropped from the sums, so that no pixels are shuffled.
    """
    scenes = frames.where(well_formed()).select("scene_id", "image")

    def fn(row):
        px = pixels_of(row["image"])
        grey = K.bgr_to_grey(px) if px.ndim == 3 and px.shape[2] == 3 else (px if px.ndim == 2 else px[..., 0])
        s, ws = _sums(grey)
        yield {"scene_id": row["scene_id"], "height": grey.shape[0], "width": grey.shape[1], "channels": 1, "pixel_sum": s, "pixel_wsum": ws}

    schema = "scene_id bigint, height int, width int, channels int, pixel_sum bigint, pixel_wsum bigint"
    return distinct_scenes(flat_map_rows(scenes, fn, schema), "height", "width", "channels", "pixel_sum", "pixel_wsum")


# --- detections ----------------------------------------------------------------


def qualifying(dets: DataFrame, threshold: float = FACE_THRESHOLD) -> DataFrame:
    """Detections scoring at least ``threshold`` (NaN never qualifies)."""
    return dets.where(~F.isnan("score") & (F.col("score") >= F.lit(threshold)))


def best_detection(dets: DataFrame, threshold: float = FACE_THRESHOLD, payload=("detector", "score")) -> DataFrame:
    """Highest-scoring qualifying detection per scene, ties to the lowest det_id.

    A partial aggregate (``max_by``), so a scene with many boxes never sorts in one task.
    """
    best = F.max_by(F.struct("det_id", *payload), F.struct("score", (-F.col("det_id")).alias("neg_id")))
    return qualifying(dets, threshold).groupBy("scene_id").agg(best.alias("b")).select("scene_id", "b.*")


def number_faces(dets: DataFrame, detector: str | None = DEFAULT_DETECTOR, max_scene_boxes: int = 1_000_000) -> DataFrame:
    """Add face_no (1..n per scene, by x1 then det_id) and face_label ``Face_i``.

    A scene with more than ``max_scene_boxes`` boxes is numbered across
    several tasks (:func:`vultus.operators.ranking.grouped_position`).
    """
    rows = dets if detector is None else dets.where(F.col("detector") == detector)
    order = [F.col("x1").cast("double"), F.col("det_id")]
    numbered = grouped_position(rows, ["scene_id"], order, "face_no", max_scene_boxes)
    return numbered.withColumn("face_no", F.col("face_no").cast("int")).withColumn(
        "face_label", C.face_label("face_no")
    )


def clamp_boxes(boxes: DataFrame, sizes: DataFrame, how: str = "left") -> DataFrame:
    """Integer boxes clamped to the frame, with status ok, empty_crop or no_scene."""
    j = boxes.join(sizes, "scene_id", how)
    has = F.col("width").isNotNull()
    x1 = F.greatest(F.lit(0), C.truncate_int(C.within_int("x1")))
    y1 = F.greatest(F.lit(0), C.truncate_int(C.within_int("y1")))
    x2 = F.least(F.col("width"), C.truncate_int(C.within_int("x2")))
    y2 = F.least(F.col("height"), C.truncate_int(C.within_int("y2")))
    out = (
        j.withColumn("cx1", F.when(has, x1))
        .withColumn("cy1", F.when(has, y1))
        .withColumn("cx2", F.when(has, x2))
        .withColumn("cy2", F.when(has, y2))
    )
    status = (
        F.when(~has, F.lit("no_scene"))
        .when((F.col("cx2") <= F.col("cx1")) | (F.col("cy2") <= F.col("cy1")), F.lit("empty_crop"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("box_status", status)


def landmark_rows(dets: DataFrame) -> DataFrame:
    """One row per stored landmark point, truncated to int, with the truncated box."""
    names = F.array(*[F.lit(n) for n in C.LANDMARK_NAMES])
    exploded = dets.where(F.col("landmarks").isNotNull()).select(
        "det_id", "scene_id", "x1", "y1", "x2", "y2", F.posexplode("landmarks").alias("pos", "pt")
    )
    return exploded.select(
        "det_id",
        (F.col("pos") + 1).cast("int").alias("point_no"),
        F.element_at(names, F.col("pos") + 1).alias("point_name"),
        C.truncate_int("pt.x").alias("x"),
        C.truncate_int("pt.y").alias("y"),
        "scene_id",
        C.truncate_int("x1").alias("bx1"),
        C.truncate_int("y1").alias("by1"),
        C.truncate_int("x2").alias("bx2"),
        C.truncate_int("y2").alias("by2"),
    )


def fallback_geometry(frames: DataFrame, dets: DataFrame, threshold: float = FACE_THRESHOLD) -> DataFrame:
    """Best detection's integer box and landmarks per scene, or an estimated geometry."""
    sizes = scene_sizes(frames)
    best = best_detection(dets, threshold, payload=("x1", "y1", "x2", "y2", "landmarks"))
    w, h = F.col("width"), F.col("height")

    def pt(x, y):
        return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))

    estimated_pts = F.array(
        pt(F.floor(w / 3), F.floor(h / 3)),
        pt(F.floor(2 * w / 3), F.floor(h / 3)),
        pt(F.floor(w / 2), F.floor(h / 2)),
        pt(F.floor(w / 3), F.floor(2 * h / 3)),
        pt(F.floor(2 * w / 3), F.floor(2 * h / 3)),
    )
    detected_pts = F.transform(
        "landmarks", lambda p: F.struct(C.truncate_int(p["x"]).alias("x"), C.truncate_int(p["y"]).alias("y"))
    )
    found = F.col("det_id").isNotNull()
    return sizes.join(best, "scene_id", "left").select(
        "scene_id",
        (~found).alias("estimated"),
        F.when(found, C.truncate_int("x1")).otherwise(F.lit(3)).alias("x1"),
        F.when(found, C.truncate_int("y1")).otherwise(F.lit(3)).alias("y1"),
        F.when(found, C.truncate_int("x2")).otherwise(w - 3).alias("x2"),
        F.when(found, C.truncate_int("y2")).otherwise(h - 3).alias("y2"),
        F.when(found, detected_pts).otherwise(estimated_pts).alias("landmarks"),
    )


# --- crops -------------------------------------------------------------------------


def _cut(pixels: np.ndarray, box: dict) -> np.ndarray:
    """The part of an image inside a box of whole numbers; a missing corner is that of the image."""
    x1, y1 = (max(0, box[c] or 0) for c in ("x1", "y1"))
    x2, y2 = (size if box[c] is None else max(0, box[c]) for c, size in (("x2", pixels.shape[1]), ("y2", pixels.shape[0])))
    return pixels[y1:y2, x1:x2]


def crop_regions(
    frames: DataFrame,
    dets: DataFrame,
    detector: str = DEFAULT_DETECTOR,
    keep_pixels: bool = False,
    boxes_per_task: int = 1024,
    store: str | None = None,
) -> DataFrame:
    """Cut every non-empty clamped box of ``detector`` out of its well-formed frame.

    ``frames`` holds each scene once (see :func:`first_copies`); boxes are kept
    in ``store``, if given (see :func:`with_marks`).

    Boxes are gathered per scene in chunks of ``boxes_per_task`` face numbers
    (a handful of small structs each) and each chunk is joined to its frame;
    one Arrow map then clamps the boxes and emits the chunk's crops.  An
    ordinary scene is one chunk, so its frame is joined once; a scene with very
    many boxes is spread over several tasks instead of one.
    """
    corners = [C.truncate_int(C.within_int(c)).alias(c) for c in ("x1", "y1", "x2", "y2")]
    boxes = number_faces(dets, detector).select("scene_id", "det_id", "face_no", *corners)
    per_chunk = boxes.groupBy(
        "scene_id", F.floor((F.col("face_no") - 1) / F.lit(boxes_per_task)).alias("chunk")
    ).agg(F.collect_list(F.struct("det_id", "face_no", "x1", "y1", "x2", "y2")).alias("boxes"))
    joined = with_marks(frames.where(well_formed()).select("scene_id", "image"), per_chunk, store)
    pix = ", pixels binary" if keep_pixels else ""
    schema = (
        "det_id bigint, scene_id bigint, face_no int, height int, width int, channels int, "
        f"pixel_sum bigint, pixel_wsum bigint{pix}"
    )

    def fn(row):
        img = row["image"]
        px = pixels_of(img)
        for b in row["boxes"]:
            crop = _cut(px, b)
            if not crop.size:
                continue
            s, ws = _sums(crop)
            out = {
                "det_id": b["det_id"],
                "scene_id": row["scene_id"],
                "face_no": b["face_no"],
                "height": crop.shape[0],
                "width": crop.shape[1],
                "channels": img["channels"],
                "pixel_sum": s,
                "pixel_wsum": ws,
            }
            if keep_pixels:
                out["pixels"] = np.ascontiguousarray(crop).tobytes()
            yield out

    return flat_map_rows(joined, fn, schema)


# --- identification of scene faces -----------------------------------------------


def crop_vector_per_detection(face_vectors: DataFrame, model_id: str = M.CURRENT_MODEL) -> DataFrame:
    """The lowest-vec_id vector of each detection for the model, with a validity flag.

    Each column is picked on its own, so that a reader of the flags alone moves no vectors.
    """
    rows = face_vectors.where(F.col("det_id").isNotNull() & (F.col("model_id") == model_id))
    return rows.groupBy("det_id").agg(
        F.min("vec_id").alias("vec_id"),
        F.min_by("embedding", "vec_id").alias("embedding"),
        F.coalesce(F.min_by(C.valid_vector("embedding", M.DIM), "vec_id"), F.lit(False)).alias("valid"),
    )


def name_faces(crops: DataFrame, gallery: DataFrame | M.ShippedGallery, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """det_id, confidence and identity of valid crop vectors against the gallery."""
    best = M.nearest(crops.where("valid"), gallery, probe_id="det_id")
    known = F.col("confidence") >= F.lit(min_similarity)
    return best.select(
        F.col("probe_id").alias("det_id"),
        "confidence",
        F.when(known, C.subject_name("pred_label")).otherwise(F.lit("Unknown")).alias("identity"),
    )


def identify_scene_faces(
    frames: DataFrame,
    dets: DataFrame,
    face_vectors: DataFrame,
    gallery: DataFrame | M.ShippedGallery | None = None,
    detector: str = DEFAULT_DETECTOR,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Every numbered box of every scene with a non-null image, named against the gallery.

    status is ``empty_crop`` (box empty after clamping), ``no_vector`` (no
    valid crop vector) or ``ok``; identity and confidence are set only for ok.
    """
    gallery = M.enrolled_vectors(face_vectors) if gallery is None else gallery
    sizes = scene_sizes(frames)
    own = dets if detector is None else dets.where(F.col("detector") == detector)
    boxes = clamp_boxes(number_faces(own, None), sizes, "inner")
    # only the vectors of these detections are picked, so a small batch of scenes
    # never aggregates the whole store; Spark knows the size of plain detections
    # and sends their ids to the vectors, which it would not do with joined boxes
    crops = crop_vector_per_detection(face_vectors.join(own.select("det_id"), "det_id", "left_semi"))
    named = name_faces(crops.join(boxes.where(F.col("box_status") == "ok").select("det_id"), "det_id", "left_semi"), gallery, min_similarity)
    j = boxes.join(crops.select("det_id", "valid"), "det_id", "left").join(named, "det_id", "left")
    status = (
        F.when(F.col("box_status") == "empty_crop", F.lit("empty_crop"))
        .when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("no_vector"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return j.select(
        "scene_id",
        "face_no",
        "face_label",
        "det_id",
        F.col("cx1").alias("x1"),
        F.col("cy1").alias("y1"),
        F.col("cx2").alias("x2"),
        F.col("cy2").alias("y2"),
        F.when(ok, F.col("identity")).alias("identity"),
        F.when(ok, F.col("confidence")).alias("confidence"),
        status.alias("status"),
    )


def match_scene_faces(
    frames: DataFrame, dets: DataFrame, face_vectors: DataFrame, detector: str = DEFAULT_DETECTOR, gallery: DataFrame | M.ShippedGallery | None = None
) -> DataFrame:
    """Every box of every scene with an image and its nearest gallery row, without numbering the faces.

    Returns ``scene_id, det_id, cropped`` (the clamped box is not empty),
    ``has_vector`` (it has a valid crop vector), ``label`` and ``confidence``;
    the last two are null without a vector or a gallery.
    """
    own = dets.where(F.col("detector") == detector)
    boxes = clamp_boxes(own, scene_sizes(frames), "inner")
    boxes = boxes.select("scene_id", "det_id", (F.col("box_status") == "ok").alias("cropped"))
    wanted = boxes.where("cropped").select("det_id")
    crops = crop_vector_per_detection(face_vectors.join(own.select("det_id"), "det_id", "left_semi"))
    crops = crops.join(wanted, "det_id", "left_semi").where("valid")
    best = M.nearest(crops, M.enrolled_vectors(face_vectors) if gallery is None else gallery, probe_id="det_id")
    best = best.select(F.col("probe_id").alias("det_id"), F.col("pred_label").alias("label"), "confidence")
    found = boxes.join(crops.select("det_id", F.lit(True).alias("has_vector")), "det_id", "left").join(best, "det_id", "left")
    return found.select("scene_id", "det_id", "cropped", F.coalesce("has_vector", F.lit(False)).alias("has_vector"), "label", "confidence")


def scene_mappings(identities: DataFrame) -> DataFrame:
    """One JSON object per scene from Face_i to identity, in face order, for named boxes."""
    named = identities.where(F.col("status") == "ok")
    per = named.groupBy("scene_id").agg(
        F.array_sort(F.collect_list(F.struct("face_no", "face_label", "identity"))).alias("faces")
    )
    entries = F.transform("faces", lambda f: F.struct(f["face_label"].alias("key"), f["identity"].alias("value")))
    return per.select(
        "scene_id", F.size("faces").cast("int").alias("n_faces"), F.to_json(F.map_from_entries(entries)).alias("mapping")
    )


def latest_rosters(identities: DataFrame, frames: DataFrame) -> DataFrame:
    """Per camera, the names of its latest scene with faces (by captured_at, scene_id), in face order.

    The latest scene is chosen from scene-level keys alone (``max_by`` is a
    partial aggregate, so a camera sending most of the frames is reduced on
    every executor), and only that scene's named boxes are then numbered.
    """
    named = identities.where(F.col("status") == "ok").select("scene_id", "face_no", "identity")
    scenes = distinct_scenes(frames.where(F.col("captured_at").isNotNull()), "camera_id", "captured_at")
    with_faces = scenes.join(named.select("scene_id").distinct(), "scene_id", "left_semi")
    latest = with_faces.groupBy("camera_id").agg(
        F.max_by("scene_id", F.struct("captured_at", "scene_id")).alias("scene_id")
    )
    rows = named.join(latest, "scene_id")
    # one scene's named boxes per camera; their face numbers are already dense
    # per scene, so this window only ranks a single scene's boxes
    numbered = rows.withColumn("position", F.row_number().over(Window.partitionBy("camera_id").orderBy("face_no")))
    return numbered.select(
        "camera_id", "scene_id", F.col("position").cast("int").alias("position"), F.col("identity").alias("name")
    )
