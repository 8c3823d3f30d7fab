"""Exact nearest vectors by inner product with vector approximations.

Vectors meet the queries in blocks. In a block every component is quantised to
a few cells, and one scan of the cells bounds all inner products. Exact vectors
are then read in the order of their bounds until no unread one can be among the
best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.llm.tables import read_table, saved

CELLS = 64
#: Vectors and queries in one block.
VECTORS, QUERIES = 8192, 1024
RESULT = "query_id long, vec_id long, score long"


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best vectors of each query; ties go to smaller ids.

    Arguments hold integers; a query is never paired with its own id.
    """
    low, high = vectors.min(0), vectors.max(0)
    width = np.maximum(-(-(high - low + 1) // CELLS), 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    scaled = queries * width.astype(np.float64)
    corner = scaled @ cells.T.astype(np.float64) + (queries @ low)[:, None]
    span = queries * (width - 1).astype(np.float64)
    slack = 1e-9 * np.abs(corner).max(initial=1) + 1e-6
    below, above = np.minimum(span, 0).sum(1) - slack, np.maximum(span, 0).sum(1) + slack
    out = []
    for q, query_id in enumerate(query_ids):
        others = np.flatnonzero(ids != query_id)
        reach = corner[q, others]
        if len(others) > k:
            sure = np.partition(reach, -k)[-k] + below[q]
            others = others[reach + above[q] >= sure]
            reach = corner[q, others]
        order = np.argsort(-reach)
        others, limit = others[order], reach[order] + above[q]
        best, step = np.empty((0, 2), np.int64), 64
        for start in range(0, len(others), step):
            if len(best) == k and best[-1, 0] > limit[start]:
                break
            read = others[start : start + step]
            best = np.concatenate([best, np.stack([vectors[read] @ queries[q], ids[read]], 1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
        out += [(int(query_id), int(i), int(s)) for s, i in best]
    return out


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    return ids, table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k vectors with the largest inner product with each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long) and vector (array of long); rows for which
    ``is_query`` holds are the queries, all other rows their candidates, and
    queries are candidates of each other. Only vectors of the same length are
    compared. Rows with a null in either column must be gone; rows that repeat
    a vec_id are separate candidates for others and none for each other.
    """
    vectors = saved(vectors.select("vec_id", "vector", F.size("vector").alias("size"), is_query.alias("is_query")), "vectors")
    counts = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = (max(1, -(-n // size)) for n, size in zip(counts, (VECTORS, QUERIES)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).select("size", "part", "query_part", "vec_id", "vector")

    asked = dealt(vectors.where("is_query"), "query_part", query_parts, "part", parts)
    given = dealt(vectors, "part", parts, "query_part", query_parts)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            (query_ids, q), (ids, v) = _matrix(queries), _matrix(candidates)
            found = block_top_k(q, query_ids, v, ids, k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ("size", "part", "query_part")
    best = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, in 1/256 steps of each component."""
    table = read_table(spark, source_dir, "embeddings").where("vec_id is not null and size(embedding) > 0")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(table.where(usable).select(F.col("vec_id").cast("long"), steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)
