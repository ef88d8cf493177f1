"""From raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the folder
of input tables.  All but the last return documents with the columns they came
with; results are written between stages, so that no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.llm import mixing, packing, quality_rules, secret_scan, simhash_dedup, tokens
from vultus.llm.scratch import Scratch
from vultus.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules for documents and hosts reject."""
    return quality_rules.judge(docs).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group linked by SimHash."""
    return simhash_dedup.drop_near_duplicates(docs, words=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring the texts' lengths up to date."""
    found = secret_scan.find_secrets(docs)
    clean = found.select("row", (F.size("spans") > 0).alias("changed"), secret_scan.redacted(F.col("row.text"), F.col("spans")).alias("text"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed"), length).otherwise(columns["n_chars"])
    return clean.select(*[column.alias(name) for name, column in columns.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the mixture has its target weights."""
    return mixing.mix(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
