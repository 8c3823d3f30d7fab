"""A TF-IDF index packed by blocks of documents, and exact search where the blocks lie.

A row of the index holds all postings of some thousand documents: their terms,
each with its documents, weights and highest weight. A search sends blocks of
queries to the index rows, so the index is never shuffled and no row is made
for a query and a document. The highest weights bound what a block can score;
it is skipped for every query that has enough better documents already. Only
the best documents of a query in all blocks of a task leave it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.best_hits import UNIT, BestHits

#: Documents and queries in a block, about.
DOCUMENTS, QUERIES = 2048, 1024
#: Tasks for each core, at least about.
TASKS_PER_CORE = 3

INDEX = (
    "block int, document_ids array<string>, terms array<string>, starts array<int>, "
    "places array<int>, weights array<double>, highest array<double>"
)
HITS = "query_id bigint, depth int, document_id string, score double, millionths bigint"

Search = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _pack(postings: pa.Table) -> pa.Table:
    """One index row; documents are in the order of their ids."""
    ids = pc.unique(postings["document_id"]).sort()
    places = pc.index_in(postings["document_id"], ids).to_numpy()
    terms = pc.unique(postings["term"].drop_null()).sort()
    known = postings["term"].is_valid().to_numpy()
    numbers = pc.index_in(postings["term"].filter(pa.array(known)), terms).to_numpy()
    places, weights = places[known], postings["weight"].to_numpy()[known]
    order = np.lexsort((places, numbers))
    starts = np.searchsorted(numbers[order], np.arange(len(terms) + 1))
    weights = weights[order]
    highest = np.maximum.reduceat(weights, starts[:-1]) if len(terms) else weights
    row = [postings["block"][0].as_py(), ids, terms, starts, places[order], weights, highest]
    types = [pa.int32(), *(pa.list_(t) for t in (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
    return pa.table([pa.array([v], t) for v, t in zip(row, types)], [f.split()[0] for f in INDEX.split(", ")])


def pack_index(postings: DataFrame, documents: DataFrame, n_docs: int) -> DataFrame:
    """Index rows from postings (document_id, term, weight) of ``documents``, which may have some without terms."""
    blocks = -(-n_docs // DOCUMENTS)
    bare = documents.select("document_id", F.lit(None).cast("string").alias("term"), F.lit(None).cast("double").alias("weight"))
    rows = postings.select("document_id", "term", "weight").union(bare)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("document_id"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    return rows.groupBy("block").applyInArrow(_pack, INDEX)


class _Block:
    """An index row ready for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.ids = row["document_ids"].flatten()
        self.terms = {t: i for i, t in enumerate(row["terms"].flatten().to_pylist())}
        self.starts, self.places, self.weights, self.highest = (row[c].flatten().to_numpy() for c in ("starts", "places", "weights", "highest"))

    def best(self, terms: list[str], weights: list[float], depth: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Places, scores and millionths of the ``depth`` best documents; None if none can reach ``least``."""
        known = [(self.terms[t], w) for t, w in zip(terms, weights) if t in self.terms]
        if (sum(w * self.highest[t] for t, w in known) + 1e-9) * UNIT + 0.5 < least:
            return None
        scores = np.zeros(len(self.ids))
        for term, weight in known:
            part = slice(self.starts[term], self.starts[term + 1])
            scores[self.places[part]] += weight * self.weights[part]
        rounded = np.floor(scores * UNIT + 0.5).astype(np.int64)
        if len(rounded) > depth:
            least = max(least, int(np.partition(rounded, -depth)[-depth]))
        found = np.flatnonzero(rounded >= least)
        found = found[np.argsort(-rounded[found], kind="stable")][:depth]
        return found, scores[found], rounded[found]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best documents of each query in all blocks of the task."""
    block, asked = None, {}
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            if block is None or block.number != row["block"][0].as_py():
                block = _Block(row)
            group = row["query_block"][0].as_py()
            if group not in asked:
                queries = row["queries"][0].as_py()
                asked[group] = queries, BestHits(*(np.array([q[c] for q in queries], np.int64) for c in ("query_id", "depth")))
            queries, best = asked[group]
            least = np.maximum(best.least, 0).astype(np.int64).tolist()
            found = [(n, block.best(q["terms"], q["weights"], q["depth"], least[n])) for n, q in enumerate(queries)]
            found = [(np.full(len(f[0]), n), *f[:2]) for n, f in found if f is not None]
            if found:
                best.keep(*map(np.concatenate, zip(*found)), block.ids)
                best.settle()
    for _, best in asked.values():
        for rows, ids, scores in best.hits():
            columns = [best.query_ids[rows], best.depths[rows].astype(np.int32), ids, scores, np.rint(scores * UNIT).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in HITS.split(", ")])


def query_blocks(queries: DataFrame, vectors: DataFrame, n_queries: int) -> DataFrame:
    """Queries (query_id, depth) with their weighted terms (query_id, term, wq), packed into blocks."""
    weighted = vectors.groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list("wq").alias("weights"))
    blocks = F.lit(max(1, -(-n_queries // QUERIES)))
    nothing = [F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("terms", "array<string>"), ("weights", "array<double>"))]
    rows = queries.join(weighted, "query_id", "left").select(
        F.pmod(F.xxhash64("query_id"), blocks).cast("int").alias("query_block"), F.struct("query_id", F.col("depth").cast("int").alias("depth"), *nothing).alias("query")
    )
    return rows.groupBy("query_block").agg(F.collect_list("query").alias("queries"))


def search_index(index: DataFrame, queries: DataFrame, deepest: int, search: Search = _search) -> DataFrame:
    """The ``depth`` best documents of each query, exactly: (query_id, rank, document_id, score).

    ``queries`` are the packed blocks of the stated queries; every one goes to
    every index row. Ranks follow the score rounded to six decimals, then the
    document_id; documents without a common term score zero and take part.
    No depth exceeds ``deepest``. ``search`` finds the best documents of a task.
    """
    blocks = max(1, queries.count())
    shares = math.ceil(TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism / blocks)
    # One block of queries to a task: it holds the best documents of these only.
    asked = queries.coalesce(1).repartition(blocks).hint("shuffle_replicate_nl")
    hits = index.coalesce(shares).crossJoin(asked).mapInArrow(search, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("millionths"), "document_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= deepest)
    return ranked.where(F.col("rank") <= F.col("depth")).select("query_id", "rank", "document_id", "score")
