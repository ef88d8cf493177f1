"""Samples of labelled documents to learn from, and scoring of all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.text_batches import text_slices
from vultus.session import ship_package

#: Most labelled documents a model is fitted on.
SAMPLE_ROWS = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``place, label, text`` of at most ``rows`` labelled documents, the same ones on every run.

    Rows without an id or a label are left out.  If an id is repeated, its
    highest label and first text by order count.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    place = F.xxhash64("doc_id")
    chosen = known.select("doc_id", "label", place.alias("place")).orderBy("place", "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("place", "label").agg(F.min("text").alias("text"))


def score_texts(docs: DataFrame, scorer: Callable[[], Callable[[list[bytes]], np.ndarray]]) -> DataFrame:
    """``doc_id, score`` of every row; ``scorer`` is called once per task and returns the function from texts to scores."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scorer()
        for batch in batches:
            found = [scores(texts) for _, texts in text_slices(batch, "text")]
            values = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
