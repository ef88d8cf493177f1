"""The operators applied to the tables of a folder, one job each, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vultus.llm import corpus_overlap as overlap
from vultus.llm import lexical_search, mixing, packing, quality_model, simhash_dedup, substring_dedup, tokens, top_k_search, toxicity
from vultus.llm import quality_rules as rules
from vultus.llm import secret_scan as secrets
from vultus.sources.tables import read_table

SEQUENCE_TOKENS = 4096
LONG_DOCUMENT_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def _fold(of: int) -> Column:
    """Number of a document's fold, from its id; a missing id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(0))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors, by inner product of components in 256ths, of every fiftieth vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = read_table(spark, folder, "embeddings").where(F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_k_search.top_k_search(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")), F.col("id") % 50 == 0, 5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    return _judged(toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)), _fold(5) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model fitted on two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1)
    return _judged(quality_model.quality_scores(docs, quality_model.fit_quality(docs, labels)), _fold(3) == 1)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the length of a long document."""
    counts = tokens.token_counts(read_table(spark, folder, "documents"), tokens.tokenizer_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokens.tokenizer_file(TOKENIZER), SEQUENCE_TOKENS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules for documents and hosts keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    judged = rules.judge(docs, ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mixture of sources flatter than the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, ["doc_id"]).select("row.doc_id", "source", "weight", "pass", "block", "place")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    known = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.described(known), 256).alias("base_sha256"),
        secrets.described(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 50 bytes or more that an earlier one holds, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_overlap(spark: SparkSession, folder: str, min_bytes: int = 50) -> DataFrame:
    """Share of each source's text that an earlier document of another source holds, in passages of ``min_bytes`` or more."""
    return overlap.held_elsewhere(read_table(spark, folder, "documents"), min_bytes)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
