"""Jobs over the embedding store: split, match, classify and report.

Every function takes the Spark session and the folder holding the input
tables and returns a DataFrame; parameters carry the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.operators import matching as M
from vultus.operators import metrics as MT
from vultus.operators import vectors as V
from vultus.session import ensure_checkpoint_dir
from vultus.sources.tables import Tables

MODELS = ("knn_k1", "knn_k3", "knn_k5", "cosine_matcher")


def _enrolled(spark: SparkSession, folder: str, model_id: str = M.CURRENT_MODEL) -> DataFrame:
    return M.enrolled_vectors(Tables(spark, folder).face_vectors, model_id)


def _probes(spark: SparkSession, folder: str, model_id: str = M.CURRENT_MODEL) -> DataFrame:
    """Scene-crop vectors of the model, with a validity flag."""
    return M.crop_vectors(Tables(spark, folder).face_vectors, model_id)


def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded per-class hold-out split of the enrolled vectors: vec_id, label, rn, is_test."""
    return M.stratified_split(_enrolled(spark, folder), test_size, seed)


def held_out(spark: SparkSession, folder: str, test_size: float = 0.3, seed: int = 42):
    """(test rows, train rows) of the enrolled vectors, split once and kept for the searches and checks that read them."""
    ensure_checkpoint_dir(spark)
    rows = M.split_rows(_enrolled(spark, folder), test_size, seed).checkpoint()
    return rows.where("is_test"), rows.where("not is_test")


def cosine_topk(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exact top-k gallery neighbours of every valid scene-crop vector."""
    probes = _probes(spark, folder).where("valid")
    return M.top_k_neighbours(probes, _enrolled(spark, folder), k)


def knn_classify(spark: SparkSession, folder: str, ks=(1, 3, 5)) -> DataFrame:
    """Majority-vote labels of held-out vectors for each k, never rejecting."""
    test, train = held_out(spark, folder)
    nb = M.top_k_neighbours(test, train, max(ks))
    votes = M.vote(nb, ks)
    return votes.join(test.select(F.col("vec_id").alias("probe_id"), "label"), "probe_id").select(
        "probe_id", F.col("k").cast("int"), "label", "pred_label"
    )


def threshold_match(spark: SparkSession, folder: str, max_distance: float = 0.4) -> DataFrame:
    """Nearest training label per held-out vector, rejected beyond ``max_distance``."""
    test, train = held_out(spark, folder)
    best = M.nearest(test, train)
    ok = M.threshold_decision("confidence", max_distance)
    return best.join(test.select(F.col("vec_id").alias("probe_id"), "label"), "probe_id").select(
        "probe_id",
        "label",
        F.when(ok, F.col("pred_label")).alias("pred_label"),
        F.col("confidence").alias("similarity"),
        ok.alias("accepted"),
    )


def _nearest_all_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Every crop probe with its nearest gallery label and similarity (nulls if invalid)."""
    probes = _probes(spark, folder)
    best = M.nearest(probes.where("valid"), _enrolled(spark, folder))
    return probes.select(F.col("vec_id").alias("probe_id"), "det_id").join(best, "probe_id", "left")


def nearest_with_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest gallery label and raw cosine similarity of every crop vector, no threshold."""
    return _nearest_all_probes(spark, folder).select("probe_id", "pred_label", "confidence")


def open_set_identify(spark: SparkSession, folder: str, min_similarity: float = 0.3) -> DataFrame:
    """Known subject name, or Unknown when the best similarity is below ``min_similarity``."""
    r = _nearest_all_probes(spark, folder)
    known = F.col("confidence").isNotNull() & (F.col("confidence") >= F.lit(min_similarity))
    return r.select(
        "probe_id",
        "det_id",
        "pred_label",
        "confidence",
        F.when(known, C.subject_name("pred_label")).otherwise(F.lit("Unknown")).alias("identity"),
    )


def predict_subject(
    spark: SparkSession, folder: str, k: int = 1, confidence_gallery: DataFrame | None = None
) -> DataFrame:
    """k-NN label plus best similarity to the confidence gallery (0.0 when empty), by default the same gallery."""
    probes = _probes(spark, folder).where("valid")
    found = M.top_k_neighbours(probes, _enrolled(spark, folder), k)
    votes = M.vote(found, (k,))
    best = found.where("rank = 1") if confidence_gallery is None else M.top_k_neighbours(probes, confidence_gallery, 1)
    conf = best.select("probe_id", F.col("similarity").alias("confidence"))
    return (
        probes.select(F.col("vec_id").alias("probe_id"))
        .join(votes, "probe_id", "left")
        .join(conf, "probe_id", "left")
        .select(
            "probe_id",
            "pred_label",
            C.subject_name("pred_label").alias("name"),
            F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        )
    )


def sweep_predictions(test: DataFrame, train: DataFrame, ks=(1, 3, 5), max_distance: float = 0.4) -> DataFrame:
    """Predictions of every matcher on one split: model, probe_id, label, pred_label.

    One neighbour search at the largest k feeds all the k-NN models and the
    threshold matcher.
    """
    nb = M.top_k_neighbours(test, train, max(ks))
    labels = test.select(F.col("vec_id").alias("probe_id"), "label")
    knn = M.vote(nb, ks).select(
        F.concat(F.lit("knn_k"), F.col("k").cast("string")).alias("model"), "probe_id", "pred_label"
    )
    top1 = nb.where(F.col("rank") == 1)
    matcher = top1.select(
        F.lit("cosine_matcher").alias("model"),
        "probe_id",
        F.when(M.threshold_decision("similarity", max_distance), F.col("gallery_label"))
        .otherwise(F.lit(MT.REJECT))
        .alias("pred_label"),
    )
    return knn.unionByName(matcher).join(labels, "probe_id")


def _rounded_metrics(ev: DataFrame, cols) -> DataFrame:
    return ev.select("model", F.col("n").alias("n_test"), *[F.round(c, 4).alias(c) for c in cols])


def model_sweep(spark: SparkSession, folder: str, ks=(1, 3, 5), max_distance: float = 0.4) -> DataFrame:
    """Accuracy, coverage and macro metrics of each matcher on one held-out split, to 4 places."""
    test, train = held_out(spark, folder)
    ev = MT.evaluate(sweep_predictions(test, train, ks, max_distance), ["model"])
    return _rounded_metrics(ev, ["accuracy", "coverage", "precision_macro", "recall_macro", "f1_macro"])


def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector without nulls or NaN scaled to unit length."""
    fv = Tables(spark, folder).face_vectors.where(C.valid_vector("embedding", None))
    return V.l2_normalize(fv.select("vec_id", "embedding")).select("vec_id", "dim", "norm", "norm_after", "embedding")


def embedding_histogram(spark: SparkSession, folder: str, n_bins: int = 120, model_id: str = M.CURRENT_MODEL) -> DataFrame:
    """120-bin histogram of all components of the current model's stored vectors."""
    fv = Tables(spark, folder).face_vectors.where((F.col("model_id") == model_id) & C.valid_vector("embedding", M.DIM))
    # rows of one file (same path and hash) count once; crop rows (no path) all count
    file_rows = M.dedupe_by_file(fv.where(F.col("path").isNotNull()).withColumn("label", F.col("label")))
    crops = fv.where(F.col("path").isNull()).select("embedding")
    return V.component_histogram(file_rows.select("embedding").unionByName(crops), "embedding", n_bins)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """2-D principal-component coordinates of every gallery vector."""
    return V.pca_2d(_enrolled(spark, folder))
