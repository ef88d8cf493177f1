"""Exact top-k search by inner product, without random access.

For every query each component is a list of all candidates, sorted by what they
would add to the score.  The lists are read from the top, in steps, and what was
read is added up.  A candidate's score then has a lower bound (the sum, plus the
least its unread lists can add) and an upper bound (the sum, plus what stands at
the depth reached).  Candidates whose upper bound is below the k-th best lower
bound are out.  A query stops when the bounds of all others meet; their sums are
the scores, and no vector is looked up by its id.

Queries and candidates are cut in blocks; every pair of blocks is one small task
that works on all its queries at once, where bounds are matrix products.  The
best k of every block are merged by rank.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch
from vultus.session import ship_package

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
FIRST_DEPTH = 1 / 16
DEEPER = 4


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest value of each row, as a column; minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full((len(scores), 1), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k, None]


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and score of each query's best ``k``, in order, and how many places of its lists each query read.

    Ties go to the earlier candidate.  ``own`` holds the place of the query's own
    vector among the candidates, or -1.
    """
    # Whole numbers are summed in the shortest floating-point type that holds every sum exactly.
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.longdouble
    # A negative component reads the list of negated values, so that all lists are read from the greatest value down.
    weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(kind)
    values = np.hstack([vectors, -vectors]).astype(kind)
    lists = np.sort(values, axis=0)[::-1]
    asking, columns = np.arange(len(queries)), np.arange(len(vectors))
    total = np.zeros((len(queries), len(vectors)), kind)
    depth, reached = 0, np.full(values.shape[1], np.inf, kind)
    read = np.zeros(len(queries), np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))]
    while len(asking) and depth < len(vectors):
        depth = min(max(DEEPER * depth, ceil(FIRST_DEPTH * len(vectors))), len(vectors))
        before, reached = reached, lists[depth - 1]
        total += weights @ np.where((values >= reached) & (values < before), values, 0).T
        unread = (values < reached).astype(kind).T
        lower, upper = total + (weights * lists[-1]) @ unread, total + (weights * reached) @ unread
        row, column = np.nonzero(columns == own[asking, None])
        lower[row, column] = upper[row, column] = -np.inf
        open_to = (upper >= _kth(lower, k)) & (upper > -np.inf)
        settled = ~(open_to & (lower < upper)).any(axis=1)
        row, column = np.nonzero(open_to & settled[:, None])
        found.append((asking[row], columns[column], lower[row, column]))
        read[asking] = depth
        needed = open_to[~settled].any(axis=0)
        asking, columns, weights, values, total = asking[~settled], columns[needed], weights[~settled], values[needed], total[~settled][:, needed]
    row, column, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept], score[kept].astype(np.int64), read


def _matrix(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and vectors of the rows whose vector has ``length`` components."""
    rows = table.filter(pc.equal(pc.list_value_length(table["vector"]), length)).sort_by("id").combine_chunks()
    return rows["id"].to_numpy(), pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, length)


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of every query (all, if fewer).

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; ``is_query``
    is a condition on ``id``.  Every other row is a candidate; ties go to the
    smaller id.  Rows with a null id, vector or component take no part.  If an
    id is repeated, its smallest vector counts, once.  Vectors are compared with
    those of their own length.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.where("id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = whole.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("asks", is_query)
    rows = Scratch(spark, "top-k").save(rows)
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(ceil(count / CANDIDATE_BLOCK), min(tasks, ceil(count / 256)), 1)
    query_blocks = max(ceil(asking / QUERY_BLOCK), 1)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = rows.where("asks").select("id", "vector", block(query_blocks).alias("q"), every(blocks).alias("c"))
    candidates = rows.select("id", "vector", block(blocks).alias("c"), every(query_blocks).alias("q"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        for length in pc.unique(pc.list_value_length(asked["vector"])).to_pylist():
            (query_ids, q), (ids, v) = _matrix(asked, length), _matrix(held, length)
            if len(ids):
                place = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
                row, column, score, _ = search_block(q, v, np.where(ids[place] == query_ids, place, -1), k)
                parts.append(pa.table({"query_id": query_ids[row], "vec_id": ids[column], "score": score}))
        return pa.concat_tables(parts) if parts else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
