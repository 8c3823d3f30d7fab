"""Documents packed by their words, and exact search by words.

Documents that differ only in numbers, such as dates, have the same words. A query
without numbers is summed up once for all of them; each document then divides the sum by
the norm of its own vector. So the documents of equal words are ranked by their norm,
and only the first of them need a look.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import tokens
from clinlake.operators.best_hits import UNIT, BestHits
from clinlake.operators.block_index import HITS, search_index

#: Documents in an index row, about.
DOCUMENTS = 32_768
#: Stands for a token with a digit; tokens have two characters or more.
NUMBER = "0"
HAS_DIGIT = r"\p{N}"

INDEX = (
    "document_ids array<string>, norms array<double>, firsts array<int>, terms array<string>, "
    "starts array<int>, places array<int>, counts array<int>"
)


def words(text: Column) -> Column:
    """The tokens of a text in one string, all numbers alike."""
    return F.array_join(F.transform(tokens(text), lambda t: F.when(t.rlike(HAS_DIGIT), NUMBER).otherwise(t)), " ")


def _terms(words: str) -> Counter:
    """Terms without a number, with their counts."""
    found = words.split(" ") if words else []
    pairs = [f"{a} {b}" for a, b in zip(found, found[1:]) if NUMBER not in (a, b)]
    return Counter([t for t in found if t != NUMBER] + pairs)


def _pack(documents: pa.Table) -> pa.RecordBatch:
    """One index row of documents (document_id, words, norm) in the order of words and norm."""
    coded = documents["words"].combine_chunks().dictionary_encode()
    firsts = np.searchsorted(coded.indices.to_numpy(), np.arange(len(coded.dictionary) + 1))
    numbers: dict[str, int] = {}
    found = [(numbers.setdefault(t, len(numbers)), place, n) for place, w in enumerate(coded.dictionary.to_pylist()) for t, n in _terms(w).items()]
    found = np.array(sorted(found), np.int32).reshape(-1, 3)
    starts = np.searchsorted(found[:, 0], np.arange(len(numbers) + 1))
    row = [documents["document_id"].combine_chunks(), documents["norm"].combine_chunks(), firsts, list(numbers), starts, found[:, 1], found[:, 2]]
    types = [pa.list_(t) for t in (pa.string(), pa.float64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [f.split()[0] for f in INDEX.split(", ")])


def _packer(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= rows:
                yield _pack(pa.Table.from_batches(waiting))
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield _pack(pa.Table.from_batches(waiting))

    return pack


def pack_words(documents: DataFrame, norms: DataFrame, n_docs: int) -> DataFrame:
    """Index rows of ``documents`` (document_id, text); ``norms`` (document_id, norm) may lack those without terms."""
    order, parts = ["words", "norm", "document_id"], math.ceil(n_docs / DOCUMENTS)
    rows = documents.select("document_id", words(F.col("text")).alias("words")).repartition(parts, "document_id").join(norms, "document_id", "left")
    rows = rows.withColumn("norm", F.coalesce("norm", F.lit(1.0))).select("document_id", "words", "norm")
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_packer(DOCUMENTS), INDEX)


class _Words:
    """An index row ready for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.ids = row["document_ids"].flatten()
        self.terms = {t: i for i, t in enumerate(row["terms"].flatten().to_pylist())}
        self.norms, self.firsts, self.starts, self.places, self.counts = (
            row[c].flatten().to_numpy() for c in ("norms", "firsts", "starts", "places", "counts")
        )
        self.sizes = np.diff(self.firsts)
        #: The smallest norm among the documents of equal words.
        self.least_norms = self.norms[self.firsts[:-1]]
        shares = self.counts / self.least_norms[self.places]
        #: What each term can add to a score at most; the last is for terms that are not here.
        self.highest = np.append(np.maximum.reduceat(shares, self.starts[:-1]) if len(self.terms) else shares, 0.0)
        self.id_order = pc.rank(self.ids).to_numpy()

    def best(self, terms: np.ndarray, weights: np.ndarray, depth: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``depth`` best documents that have a term and reach ``least`` millionths."""
        sums = np.zeros(len(self.sizes))
        for term, weight in zip(terms[terms >= 0], weights[terms >= 0]):
            part = slice(self.starts[term], self.starts[term + 1])
            sums[self.places[part]] += weight * self.counts[part]
        tops = np.floor(sums / self.least_norms * UNIT + 0.5)
        if len(tops) > depth:
            least = max(least, np.partition(tops, -depth)[-depth])
        chosen = np.flatnonzero((tops >= least) & (sums > 0))
        many = chosen[self.sizes[chosen] >= depth]
        if len(many):
            least = max(least, np.floor(sums[many] / self.norms[self.firsts[many] + depth - 1] * UNIT + 0.5).max())
            chosen = chosen[tops[chosen] >= least]
        sizes = self.sizes[chosen]
        found = np.arange(sizes.sum()) + np.repeat(self.firsts[chosen] - np.cumsum(sizes) + sizes, sizes)
        scores = np.repeat(sums[chosen], sizes) / self.norms[found]
        rounded = np.floor(scores * UNIT + 0.5)
        enough = rounded >= least
        found, scores, rounded = found[enough], scores[enough], rounded[enough]
        if len(found) > depth:
            order = np.lexsort((self.id_order[found], -rounded))[:depth]
            found, scores = found[order], scores[order]
        return found, scores


class _Queries:
    """A block of queries and the best documents of each so far."""

    def __init__(self, queries: list[dict], first_ids: pa.Array):
        queries = sorted(queries, key=lambda q: not q["terms"])
        self.best = BestHits(*(np.array([q[c] for q in queries], np.int64) for c in ("query_id", "depth")))
        self.terms, numbers = np.unique(np.array([t for q in queries for t in q["terms"]], dtype=object), return_inverse=True)
        self.numbers, self.weights = numbers, np.array([w for q in queries for w in q["weights"]])
        #: Where the terms of each query start; queries without any come last.
        self.starts = np.cumsum([0, *(len(q["terms"]) for q in queries if q["terms"])])
        self.first_ids, self.fill = first_ids, []

    def add(self, index: _Words) -> None:
        self.fill += index.ids.filter(pc.is_in(index.ids, self.first_ids)).to_pylist()
        if not len(self.terms):
            return
        terms = np.array([index.terms.get(t, -1) for t in self.terms])[self.numbers]
        bounds = np.add.reduceat(self.weights * index.highest[terms], self.starts[:-1])
        least = np.maximum(self.best.least, 0)
        found = []
        for n in np.flatnonzero((bounds > 0) & ((bounds + 1e-9) * UNIT + 0.5 >= least[: len(bounds)])):
            part = slice(self.starts[n], self.starts[n + 1])
            places, scores = index.best(terms[part], self.weights[part], int(self.best.depths[n]), least[n])
            found.append((np.full(len(places), n), places, scores))
        if found:
            self.best.keep(*map(np.concatenate, zip(*found)), index.ids)
            self.best.settle()

    def hits(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """The best documents; those without a common term, in the order of their ids, where others are too few."""
        known: dict[int, set[str]] = {}
        counts = np.zeros(len(self.best.depths), np.int64)
        for rows, ids, scores in self.best.hits():
            yield rows, ids, scores
            counts += np.bincount(rows, minlength=len(counts))
            few = counts[rows] < self.best.depths[rows]
            for n, i in zip(rows[few].tolist(), ids.filter(pa.array(few)).to_pylist()):
                known.setdefault(n, set()).add(i)
        fill = sorted(self.fill)
        for n in np.flatnonzero(counts < self.best.depths).tolist():
            others = [i for i in fill if i not in known.get(n, ())][: self.best.depths[n] - counts[n]]
            yield np.full(len(others), n), pa.array(others, pa.string()), np.zeros(len(others))


def _searcher(first_ids: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, _Queries] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                group = row["query_block"][0].as_py()
                if group not in asked:
                    asked[group] = _Queries(row["queries"][0].as_py(), pa.array(first_ids, pa.string()))
                asked[group].add(_Words(row))
        for queries in asked.values():
            for rows, ids, scores in queries.hits():
                columns = [queries.best.query_ids[rows], queries.best.depths[rows].astype(np.int32), ids, scores, np.rint(scores * UNIT).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in HITS.split(", ")])

    return search


def search_words(index: DataFrame, queries: DataFrame, documents: DataFrame, deepest: int) -> DataFrame:
    """:func:`search_index` for queries without numbers, over rows of :func:`pack_words`.

    The weight of a query's term is multiplied by the term's idf.
    """
    # At most ``deepest`` ids: they fill up the hits of queries that few documents match.
    first_ids = [d["document_id"] for d in documents.select("document_id").orderBy("document_id").limit(deepest).collect()]
    return search_index(index, queries, deepest, _searcher(first_ids))
