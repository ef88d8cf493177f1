"""Evaluation metrics over prediction tables.

A predictions table has grouping columns (for example ``run_id`` and
``model``), the true ``label`` and ``pred_label``; a ``pred_label`` of -1 or
null is a rejection.  Every metric is a pair of partial aggregates: per-class
counts, then per-group means, so no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vultus.functions import columns as C

REJECT = -1


def accepted(pred: str = "pred_label"):
    return F.col(pred).isNotNull() & (F.col(pred) != REJECT)


def correct(label: str = "label", pred: str = "pred_label"):
    return F.coalesce(F.col(pred) == F.col(label), F.lit(False))


def _safe_div(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def class_counts(preds: DataFrame, group: Sequence[str], support_over_all: bool = False) -> DataFrame:
    """Per group and class: ``support`` (true rows), ``predicted`` and ``tp``.

    Classes are the labels and predictions of accepted rows; with
    ``support_over_all`` the labels of rejected rows count too (rejects then
    count against recall).
    """
    acc = accepted()
    true_side = F.when(acc | F.lit(support_over_all), F.struct(F.col("label").alias("cls"), F.lit(1).alias("t"), correct().cast("int").alias("tp"), F.lit(0).alias("p")))
    pred_side = F.when(acc, F.struct(F.col("pred_label").alias("cls"), F.lit(0).alias("t"), F.lit(0).alias("tp"), F.lit(1).alias("p")))
    contrib = preds.select(*group, F.explode(F.array(true_side, pred_side)).alias("c")).where(F.col("c").isNotNull())
    return contrib.groupBy(*group, F.col("c.cls").alias("cls")).agg(
        F.sum("c.t").alias("support"), F.sum("c.p").alias("predicted"), F.sum("c.tp").alias("tp")
    )


def per_class_scores(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    return counts.select(*group, "cls", "support", p.alias("precision"), r.alias("recall")).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall"))
    )


def evaluate(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """n, accuracy (rejects wrong), coverage and macro precision, recall and F1.

    Macro values average over the classes among accepted rows' labels and
    predictions; a group with no accepted row gets 0.
    """
    totals = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(correct().cast("int")).alias("_correct"),
        F.sum(accepted().cast("int")).alias("_accepted"),
    )
    scores = per_class_scores(class_counts(preds, group), group)
    macro = scores.groupBy(*group).agg(
        F.avg("precision").alias("precision_macro"), F.avg("recall").alias("recall_macro"), F.avg("f1").alias("f1_macro")
    )
    return totals.join(macro, list(group), "left").select(
        *group,
        "n",
        (F.col("_correct") / F.col("n")).alias("accuracy"),
        (F.col("_accepted") / F.col("n")).alias("coverage"),
        F.coalesce("precision_macro", F.lit(0.0)).alias("precision_macro"),
        F.coalesce("recall_macro", F.lit(0.0)).alias("recall_macro"),
        F.coalesce("f1_macro", F.lit(0.0)).alias("f1_macro"),
    )


def confusion_counts(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Non-zero cells of the true-by-predicted matrix, rejects left out."""
    return (
        preds.where(accepted())
        .groupBy(*group, "label", "pred_label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def classification_report(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    scores = per_class_scores(class_counts(preds, group, support_over_all=True), group)
    per_class = scores.select(
        *group,
        F.col("cls").cast("string").alias("class"),
        "precision",
        "recall",
        F.col("f1").alias("f1_score"),
        F.col("support").cast("bigint").alias("support"),
    )
    totals = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_all"), F.sum(correct().cast("int")).alias("_correct")
    )
    sums = scores.groupBy(*group).agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("support").alias("ws"),
    )
    s = totals.join(sums, list(group), "left")
    dbl = "double"
    acc = s.select(
        *group,
        F.lit("accuracy").alias("class"),
        F.lit(None).cast(dbl).alias("precision"),
        F.lit(None).cast(dbl).alias("recall"),
        (F.col("_correct") / F.col("_all")).alias("f1_score"),
        F.col("_all").cast("bigint").alias("support"),
    )
    macro = s.select(
        *group,
        F.lit("macro avg").alias("class"),
        F.coalesce("mp", F.lit(0.0)).alias("precision"),
        F.coalesce("mr", F.lit(0.0)).alias("recall"),
        F.coalesce("mf", F.lit(0.0)).alias("f1_score"),
        F.col("_all").cast("bigint").alias("support"),
    )
    weighted = s.select(
        *group,
        F.lit("weighted avg").alias("class"),
        _safe_div(F.col("wp"), F.col("ws")).alias("precision"),
        _safe_div(F.col("wr"), F.col("ws")).alias("recall"),
        _safe_div(F.col("wf"), F.col("ws")).alias("f1_score"),
        F.col("_all").cast("bigint").alias("support"),
    )
    return per_class.unionByName(acc).unionByName(macro).unionByName(weighted)


def review_samples(preds: DataFrame, group: Sequence[str], max_show: int = 40, order_col: str = "probe_id") -> DataFrame:
    """The first ``max_show`` rows of each group overall, among correct and among incorrect ones.

    The per-bucket limit is a ranking window with a row limit, which Spark
    evaluates as a partial top-k before the shuffle.
    """
    ok = correct()
    tagged = preds.select(
        *group,
        order_col,
        "label",
        "pred_label",
        ok.alias("correct"),
        F.explode(F.array(F.lit("all"), F.when(ok, F.lit("correct")).otherwise(F.lit("incorrect")))).alias("bucket"),
    )
    w = Window.partitionBy(*group, "bucket").orderBy(order_col)
    ranked = tagged.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= max_show)
    return ranked.select(
        *group,
        "bucket",
        F.col("slot").cast("int").alias("slot"),
        order_col,
        C.subject_name("label").alias("true_name"),
        F.when(F.col("pred_label") == REJECT, F.lit("unk")).otherwise(C.subject_name("pred_label")).alias("pred_name"),
        "correct",
    )
