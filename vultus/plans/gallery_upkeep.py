"""Upkeep of the enrolled gallery: copies of photos, a smaller gallery, thresholds per subject, and a change of the face model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.functions import columns as C
from vultus.operators import gallery as G
from vultus.operators import matching as M
from vultus.operators.photo_copies import copy_groups
from vultus.operators.ranking import global_position
from vultus.plans.enrolment import build_gallery, save_gallery
from vultus.session import ensure_checkpoint_dir, job_dir
from vultus.sources.tables import Tables


def photo_copies(spark: SparkSession, folder: str, max_bits: int = 8) -> DataFrame:
    """Photos that are stored again in another size or brightness.

    Copies on both sides of a split into training and test images make a
    matcher look better than it is.
    """
    ensure_checkpoint_dir(spark)
    return copy_groups(Tables(spark, folder).face_files, max_bits)


def condensed_gallery(spark: SparkSession, folder: str, max_distance: float = 0.4, out_dir: str | None = None) -> DataFrame:
    """Few exemplars per subject that stand for all its vectors, also saved as a gallery for matching.

    Every enrolled vector is within the matcher's distance of an exemplar of its subject.
    """
    enrolled = M.enrolled_vectors(Tables(spark, folder).face_vectors).where(F.exists("embedding", lambda x: x != 0))
    target = out_dir or job_dir(spark, "condensed_gallery", folder)
    chosen = G.exemplars(enrolled, max_distance).checkpoint()
    save_gallery(spark, build_gallery(chosen), target)
    return chosen.select("vec_id", "label", "n_covered")


def subject_thresholds(spark: SparkSession, folder: str, stranger_rate: float = 0.001) -> DataFrame:
    """The least rejection threshold, in hundredths, at which a subject accepts few enough strangers.

    One threshold for all is too low for subjects with many photos, since some of
    them resemble more strangers.
    """
    enrolled = M.enrolled_vectors(Tables(spark, folder).face_vectors)
    sizes = enrolled.groupBy("label").agg(F.count("*").alias("n_vectors"))
    total = enrolled.count()
    side = lambda own: F.collect_list(F.when(F.col("own") == own, F.struct("level", "n")))
    levels = G.likeness_levels(enrolled).groupBy("label").agg(side(False).alias("strangers"), side(True).alias("own"))
    joined = sizes.join(levels, "label", "left").withColumn("n_strangers", total - F.col("n_vectors"))

    def share(counts: str, of, pct):
        reached = F.aggregate(F.coalesce(counts, F.array()), F.lit(0).cast("bigint"), lambda a, x: a + F.when(x["level"] >= pct, x["n"]).otherwise(0))
        return F.when(of > 0, reached / of).otherwise(F.lit(0.0))

    strangers = F.col("n_strangers")
    least = F.get(F.filter(F.sequence(F.lit(0), F.lit(100)), lambda pct: share("strangers", strangers, pct) <= stranger_rate), F.lit(0))
    found = joined.withColumn("threshold_pct", least)
    known = F.col("threshold_pct").isNotNull()
    return found.select(
        "label",
        "n_vectors",
        "threshold_pct",
        F.when(known, share("strangers", strangers, F.col("threshold_pct"))).alias("stranger_accepted"),
        F.when(known & (F.col("n_vectors") > 1), share("own", F.col("n_vectors"), F.col("threshold_pct"))).alias("own_accepted"),
    )


def model_upgrade(spark: SparkSession, folder: str, old_model: str = "embedder_v1", new_model: str = M.CURRENT_MODEL) -> DataFrame:
    """Every photo that both models have embedded, with the name each gives it and whether the name changes.

    A photo is named after the most similar other photo; copies of it don't count.
    """
    ensure_checkpoint_dir(spark)
    usable = Tables(spark, folder).face_vectors.where(
        F.col("path").isNotNull() & F.col("content_hash").isNotNull() & F.col("label").isNotNull() & (F.col("source") != "failed") & C.valid_vector("embedding", M.DIM)
    )
    photo = ["path", "content_hash"]
    per_model = {m: M.dedupe_by_file(usable.where(F.col("model_id") == m)) for m in (old_model, new_model)}
    both = per_model[old_model].select(*photo).join(per_model[new_model].select(*photo), photo)
    contents = global_position(both.select("content_hash").distinct(), ["content_hash"], "content")

    def named(model: str, name: str) -> DataFrame:
        rows = per_model[model].join(both, photo).join(contents, "content_hash").checkpoint()
        best = M.top_k_neighbours(rows, rows, 1, gallery_label="content", ignored_label="content").select("probe_id", "gallery_id")
        best = best.join(rows.select(F.col("vec_id").alias("gallery_id"), F.col("label").alias(name)), "gallery_id")
        return rows.join(best.drop("gallery_id"), F.col("vec_id") == F.col("probe_id"), "left").select(*photo, "label", name)

    found = named(new_model, "new_pred_label").join(named(old_model, "old_pred_label").drop("label"), photo)
    return found.select(*photo, "label", "old_pred_label", "new_pred_label", (~F.col("old_pred_label").eqNullSafe(F.col("new_pred_label"))).alias("changed"))
