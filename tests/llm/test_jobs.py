"""The jobs over a folder of tables and the stages of the corpus pipeline, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vultus.llm import jobs, mixing, quality_model, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, n_chars long, h string, row string, spans string, _h string"


def words(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abdeilmnorstu"), random.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: clean, copied, with made-up secrets, null, empty, and one of over 2 MB; columns named like those of the stages."""
    texts = [words(i, 60) for i in range(40)]
    texts += [texts[0], texts[1].upper().replace(" ", "  "), f"{words(70, 50)} secret=abcdefghijklmnop {words(71, 50)}", None, "", "too short", words(5, 4000) + " " + " ".join(f"w{i}" for i in range(300_000))]
    rows = [(i, t, None if i == 4 else f"host{i % 3}", len(t or ""), "h", "r", "s", "_h") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, rows[2], (None, words(90, 60), "host0", 0, "h", "r", "s", "_h")], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(i, [i / 256, 1.5, -0.001]) for i in range(60)] + [(100, [float("nan"), 0.0, 0.0]), (150, [None, 0.0, 0.0]), (200, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path, dict(enumerate(texts))


def test_values_of_the_jobs(spark, folder):
    path, texts = folder
    counts = {r["doc_id"]: r for r in jobs.token_counts(spark, path).collect()}
    assert counts[46]["over_limit"] and counts[46]["n_bytes"] == len(texts[46]) > 2 << 20 and (counts[43]["n_tokens"], counts[43]["over_limit"]) == (0, False)
    model = tokens.Encoder(tokens.tokenizer_file(jobs.TOKENIZER))
    assert counts[46]["n_tokens"] == sum(len(model.encode([w.encode()])[0]) // 4 for w in texts[46].split())
    best = [tuple(r) for r in jobs.exact_top_k(spark, path).where("query_id = 50").orderBy("rank").collect()]
    score = lambda i: 50 * i + 384 * 384 + 1  # components in 256ths, rounded down
    assert best == [(50, r + 1, i, score(i)) for r, i in enumerate((59, 58, 57, 56, 55))]
    prints = {r["doc_id"]: r for r in jobs.near_duplicates(spark, path).collect()}
    assert prints[43]["fingerprint"] == "0" * 16 and prints[40]["component_id"] == 0
    secrets = {r["doc_id"]: r for r in jobs.secret_scan(spark, path).collect()}
    at = texts[42].index("secret=")
    assert secrets[42]["spans"] == f"assign:{at}:{at + 23}" and secrets[42]["base_sha256"] == hashlib.sha256(secrets[42]["spans"].encode()).hexdigest()
    assert secrets[43]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    for job, fold in ((jobs.toxicity_scores, lambda i: zlib.crc32(str(i).encode()) % 5 == 0), (jobs.quality_scores, lambda i: zlib.crc32(str(i).encode()) % 3 == 1)):
        for r in job(spark, path).where("doc_id is not null").collect():
            assert r["held_out"] == fold(r["doc_id"]) and r["predicted"] == int(r["score"] >= 0.5) and 0 <= r["score"] <= 1


def test_stages_keep_columns_and_clean_documents(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), path).count() == 0
        docs = stage(spark, docs, path)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") and docs.where("h != 'h' or row != 'r' or _h != '_h'").isEmpty()
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(range(40)) | {42, None} <= set(kept) and not {40, 41, 43, 44, 45} & set(kept)
    assert "secret" not in kept[42]["text"] and kept[42]["n_chars"] == len(kept[42]["text"]) and kept[7]["text"] == texts[7]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id != 46"), path)
    assert packed.select("doc_id").distinct().count() == len(set(kept) - {None, 46})


def test_exponent_equals_a_plain_search(spark):
    """The largest exponent whose mixture, with repeats limited, still has the wanted entropy."""
    shares = [0.6, 0.25, 0.1, 0.04, 0.01]

    def entropy(exponent: float) -> float:
        weights = [s * min((shares[0] / s) ** (1 - exponent), 4.0) for s in shares]
        return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) / math.log(len(shares))

    expected = max(i / 10_000 for i in range(10_001) if entropy(i / 10_000) >= 0.8)
    assert mixing.find_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), 0.8, 4.0) == pytest.approx(expected, abs=2e-4)


def test_scores_depend_on_the_text_alone(spark, folder):
    path, _ = folder
    docs, labels = spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet")
    for fit, score in ((toxicity.fit_toxicity, toxicity.toxicity_scores), (quality_model.fit_quality, quality_model.quality_scores)):
        model = fit(docs, labels)
        changed = docs.withColumns({"source": F.lit("other"), "doc_id": F.col("doc_id") + 1000})
        assert sorted(r["score"] for r in score(docs, model).collect()) == sorted(r["score"] for r in score(changed, model).collect())
        assert score(docs.where("false"), model).count() == 0
