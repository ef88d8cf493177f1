"""Report jobs over stored prediction runs (``probe_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.operators import metrics as MT
from vultus.session import job_dir
from vultus.sources.tables import Tables

RUN_GROUP = ["run_id", "model"]

# Display names and settings of the four matchers, as the tuning table shows them.
VARIANTS = [
    ("knn_k1", "KNN k=1 (cosine)", "default"),
    ("knn_k3", "KNN k=3 (cosine)", "k=3"),
    ("knn_k5", "KNN k=5 (cosine)", "k=5"),
    ("cosine_matcher", "Cosine Threshold Matcher", "thresh=0.4"),
]


def stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction rows with copies removed (one per run, model and probe)."""
    return Tables(spark, folder).probe_predictions.dropDuplicates(["run_id", "model", "probe_id"])


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, coverage and macro precision, recall and F1 per run and model."""
    return MT.evaluate(stored_predictions(spark, folder), RUN_GROUP)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero true-by-predicted counts per run and model, rejects left out."""
    cm = MT.confusion_counts(stored_predictions(spark, folder), RUN_GROUP)
    return cm.select("run_id", "model", "label", "pred_label", F.col("count").cast("bigint"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support plus the three summary rows."""
    return MT.classification_report(stored_predictions(spark, folder), RUN_GROUP)


def review_samples(spark: SparkSession, folder: str, max_show: int = 40) -> DataFrame:
    """First ``max_show`` predictions per run and model: overall, correct and incorrect."""
    r = MT.review_samples(stored_predictions(spark, folder), RUN_GROUP, max_show)
    return r.select("run_id", "model", "bucket", "slot", "probe_id", "true_name", "pred_name", "correct")


def tuning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro F1 of each matcher variant per run, with its setting."""
    ev = MT.evaluate(stored_predictions(spark, folder), RUN_GROUP)
    names = spark.createDataFrame(VARIANTS, "model string, variant string, note string")
    return ev.join(F.broadcast(names), "model").select(
        "run_id", "variant", F.round("accuracy", 4).alias("accuracy"), F.round("f1_macro", 4).alias("f1_macro"), "note"
    )


def performance_table(preds: DataFrame, group=RUN_GROUP) -> DataFrame:
    """Accuracy and macro metrics rounded to 4 places, halves away from zero."""
    ev = MT.evaluate(preds, group)
    return ev.select(
        *group,
        *[F.round(c, 4).alias(c) for c in ("accuracy", "precision_macro", "recall_macro", "f1_macro")],
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header and no index column, replacing earlier output.

    ``single_file`` writes one file from one task; use it only for small
    report tables (a row per run and model), never for per-subject tables.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("header", True).csv(path)


def report_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the evaluation report tables as CSV (overwriting) and return the performance rows.

    Two tables, one file each: ``performance_metrics`` (accuracy and macro
    metrics per run and model) and ``before_after_tuning`` (each matcher
    variant with its setting).
    """
    preds = Tables(spark, folder).probe_predictions.distinct()
    table = performance_table(preds)
    target = out_dir or job_dir(spark, "report_export", folder)
    write_csv(table.orderBy(*RUN_GROUP), f"{target}/performance_metrics", single_file=True)
    write_csv(tuning_report(spark, folder).orderBy("run_id", "variant"), f"{target}/before_after_tuning", single_file=True)
    return table


def subject_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Folder name, report name and roster entry of every predicted label (-1 is Unknown)."""
    t = Tables(spark, folder)
    labels = t.probe_predictions.select("pred_label").distinct()
    subj = t.subjects.select(
        F.col("subject_no"),
        F.regexp_replace("display_name", r"(?U)^\s+|\s+$", "").alias("display_name"),
    ).dropDuplicates(["subject_no"])
    rejected = F.col("pred_label") == MT.REJECT
    name = F.when(rejected, F.lit("Unknown")).otherwise(F.concat(F.lit("s"), (F.col("pred_label") + 1).cast("string")))
    return labels.join(subj, labels.pred_label + 1 == subj.subject_no, "left").select(
        "pred_label",
        name.alias("name"),
        F.when(rejected, F.lit("unk")).otherwise(name).alias("report_name"),
        F.col("subject_no").cast("int").alias("subject_no"),
        "display_name",
    )
