"""Language identification of words and texts with a linear-chain random field.

Each word is scored from its affixes and other character n-grams (hashed) and
from a lexicon of frequent words; learned transitions say how often a text
switches language. Forward-backward over the words gives every word's
posterior, so texts that mix languages are labelled run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clinlake.llm.tables import read_table
from clinlake.llm.words import Words, text_slices

UNDETERMINED = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 17
#: Words in one chain; a longer text is labelled in chains of this length.
CHAIN = 128
#: Letters that a text is given credit for before its own are judged.
CREDIT = 20
#: Share of the learned texts' letters that the familiar groups of three cover.
COVERED = 0.98


@dataclass(frozen=True)
class Training:
    """Settings of a fit: ``documents`` bounds the sampled texts of each language.

    Training chains are put together from runs of words of different
    languages, ``run`` words long on average.
    """

    documents: int = 300
    run: int = 40
    lexicon_count: int = 5
    steps: int = 250
    chains: int = 64
    rate: float = 0.3
    seed: int = 5


def feature_rows(words: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for each word: (rows, first position of each word).

    A word takes one position for its left edge and one for each letter; the
    columns are the n-grams that begin there, edges included, and the last
    column the word itself. Row 0 is always zero.
    """
    n = len(words.starts)
    starts = words.starts + np.arange(n)
    chars = np.zeros(len(words.codes) + n + max(GRAMS), np.uint32)
    chars[np.arange(len(words.codes)) + np.repeat(np.arange(1, n + 1), words.lengths)] = words.codes + 1
    size = len(words.codes) + n
    rows = np.zeros((len(GRAMS) + 1, size), np.int32)
    hashed, inner = chars[:size] * np.uint32(0x9E3779B1), np.ones(size, bool)
    for k in range(1, max(GRAMS)):
        if k > 1:
            inner &= chars[k - 1 : k - 1 + size] > 0
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77) + chars[k : k + size]
        if k + 1 in GRAMS:
            spread = (hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE3D)
            rows[GRAMS.index(k + 1)] = np.where(inner, (spread >> np.uint32(15)).astype(np.int32) + 1, 0)
    if len(lexicon) and n:
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
        rows[-1, starts] = np.where(lexicon[place] == hashes, place + BUCKETS + 1, 0)
    return rows, starts


def letter_groups(words: Words) -> np.ndarray:
    """A number below 2^22 for each letter with its neighbours in the word, edges included."""
    n = len(words.starts)
    chars = np.zeros(len(words.codes) + n + 1, np.uint32)
    place = np.arange(len(words.codes)) + np.repeat(np.arange(1, n + 1), words.lengths)
    chars[place] = words.codes + 1
    mixed = chars[place - 1] * np.uint32(0x9E3779B1) + chars[place] * np.uint32(0x85EBCA77) + chars[place + 1] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(10)).astype(np.int32)


def familiar_groups(words: Words) -> np.ndarray:
    """Whether each number is among the most frequent groups, which cover nearly all letters of ``words``."""
    counts = np.bincount(letter_groups(words), minlength=1 << 22)
    order = np.argsort(-counts)
    covered = np.cumsum(counts[order])
    familiar = np.zeros(1 << 22, bool)
    familiar[order[: np.searchsorted(covered, COVERED * covered[-1]) + 1]] = True
    return familiar & (counts > 0)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors of labels (chains, words, labels) and expected moves (labels, labels).

    ``scores`` has one chain in a row, padded to the longest; ``moves`` are log weights.
    """
    chains, size, labels = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(moves - moves.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, size):
        step = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(size - 2, -1, -1):
        step = (emit[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], step / step.sum(1, keepdims=True), 1)
    posterior = ahead * back
    posterior /= posterior.sum(2, keepdims=True)
    expected = np.zeros((labels, labels))
    if size > 1:
        right = emit[:, 1:] * back[:, 1:]
        pairs = ahead[:, :-1, :, None] * move * right[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        expected = pairs[np.arange(1, size)[None, :] < lengths[:, None]].sum(0)
    return posterior, expected


@dataclass(frozen=True)
class WordTagger:
    """A fitted model; ``languages`` is empty if there was nothing to learn from."""

    languages: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    familiar: np.ndarray

    def familiarity(self, words: Words) -> np.ndarray:
        """The share of each text's letters that stand in familiar groups, from 0 to 1.

        It is low for letters at random and for languages unlike the learned
        ones, and near 1 for texts that mix those. A few letters say little:
        every text starts with a credit of CREDIT familiar ones.
        """
        known = np.concatenate([[0], np.cumsum(self.familiar[letter_groups(words)])])
        ends = np.concatenate([words.starts, [len(words.codes)]])[words.bounds]
        return (np.diff(known[ends]) + CREDIT) / (np.diff(ends) + CREDIT)

    def posteriors(self, words: Words) -> np.ndarray:
        """The probability of each language for each word, one text's words in chains of CHAIN."""
        rows, starts = feature_rows(words, self.lexicon)
        scores = sum(self.weights[r] for r in rows)
        scores = np.add.reduceat(scores, starts, axis=0)
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        place = np.arange(len(starts)) - words.bounds[text]
        first = np.flatnonzero(place % CHAIN == 0)
        lengths = np.diff(np.append(first, len(starts)))
        out = np.empty_like(scores)
        for size in (8, 32, CHAIN):
            some = np.flatnonzero((lengths <= size) & (lengths > {8: 0, 32: 8}.get(size, 32)))
            if len(some):
                inside = np.arange(size) < lengths[some, None]
                index = np.where(inside, first[some, None] + np.arange(size), 0)
                posterior = self._chain_posteriors(scores[index], lengths[some])
                out[index[inside]] = posterior[inside]
        return out

    def _chain_posteriors(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """As forward_backward without expected moves."""
        chains, size, _ = scores.shape
        emit = np.exp(scores - scores.max(2, keepdims=True)).transpose(1, 0, 2).copy()
        move = np.exp(self.moves - self.moves.max()).astype(np.float32)
        ahead, back = np.empty_like(emit), np.ones_like(emit[0])
        ahead[0] = emit[0]
        for t in range(1, size):
            step = (ahead[t - 1] @ move) * emit[t]
            ahead[t] = step / step.sum(1, keepdims=True)
        for t in range(size - 2, -1, -1):
            step = (emit[t + 1] * back) @ move.T
            back = np.where((t + 1 < lengths)[:, None], step / step.sum(1, keepdims=True), np.float32(1))
            ahead[t] *= back
        ahead /= ahead.sum(2, keepdims=True)
        return ahead.transpose(1, 0, 2)


def fit_word_tagger(texts: dict[str, list[str]], s: Training = Training()) -> WordTagger:
    """Learn from whole texts by language, by stochastic gradient steps on the chains' likelihood."""
    names = tuple(sorted(k for k, v in texts.items() if Words.of(v, "isalpha").lengths.size))
    if not names:
        return WordTagger((), np.zeros((1, 0), np.float32), np.zeros((0, 0)), np.empty(0, np.uint64), np.zeros(1 << 22, bool))
    words = Words.of(["\n".join(texts[k]) for k in names], "isalpha")
    seen, times = np.unique(words.hashes(), return_counts=True)
    lexicon = seen[times >= s.lexicon_count]
    rows, starts = feature_rows(words, lexicon)
    spans = words.lengths + 1
    labels, rng = len(names), np.random.default_rng(s.seed)
    weights, moves = np.zeros((BUCKETS + 1 + len(lexicon), labels), np.float32), np.zeros((labels, labels))
    grown, grown_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(s.steps):
        switch = rng.random((s.chains, CHAIN)) < 1 / s.run
        switch[:, 0] = True
        run = np.cumsum(switch.reshape(-1)) - 1
        lang = rng.integers(0, labels, run[-1] + 1)
        begin = rng.random(run[-1] + 1)
        place = np.arange(run.size) - np.flatnonzero(switch.reshape(-1))[run]
        low, high = words.bounds[lang[run]], words.bounds[lang[run] + 1]
        chosen = low + ((begin[run] * (high - low)).astype(np.int64) + place) % (high - low)
        truth = lang[run].reshape(switch.shape)
        ends = np.cumsum(spans[chosen])
        index = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + spans[chosen], spans[chosen])
        features = rows[:, index]
        scores = np.add.reduceat(sum(weights[r] for r in features), ends - spans[chosen], axis=0).reshape(*switch.shape, labels)
        posterior, expected = forward_backward(scores.astype(np.float64), np.full(s.chains, CHAIN), moves)
        error = np.eye(labels)[truth] - posterior
        error = np.repeat(error.reshape(-1, labels), spans[chosen], axis=0) / s.chains
        gradient = np.stack([np.bincount(features.reshape(-1), np.tile(error[:, k], len(features)), len(weights)) for k in range(labels)], 1)
        gradient[0] = 0
        grown += gradient**2
        weights += s.rate * gradient / np.sqrt(grown)
        counted = np.zeros_like(moves)
        np.add.at(counted, (truth[:, :-1].reshape(-1), truth[:, 1:].reshape(-1)), 1)
        gradient = (counted - expected) / s.chains
        grown_moves += gradient**2
        moves += s.rate * gradient / np.sqrt(grown_moves)
    return WordTagger(names, weights, moves, lexicon, familiar_groups(words))


def train_word_tagger(labelled: DataFrame, settings: Training = Training()) -> WordTagger:
    """Fit on a sample of ``labelled`` (doc_id, text, lang): at most ``settings.documents`` whole texts of each language."""
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= settings.documents)
    texts: dict[str, list[str]] = {}
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    for row in sorted(rows.select("lang", "doc_id", "text").toLocalIterator()):
        texts.setdefault(row.lang, []).append(row.text)
    return fit_word_tagger(texts, settings)


def _predict(batches: Iterator[pa.RecordBatch], model: WordTagger, kept: int) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for i, j in text_slices(texts):
            words = Words.of(texts[i:j], "isalpha")
            counts = np.diff(words.bounds)
            best, score, runs = np.full(j - i, len(names) - 1), np.zeros(j - i), [[] for _ in range(j - i)]
            if len(words.starts) and model.languages:
                posterior = model.posteriors(words)
                some = np.flatnonzero(counts)
                share = np.add.reduceat(posterior.astype(np.float64), words.bounds[some], axis=0) / counts[some, None]
                best[some], score[some] = share.argmax(1), np.minimum(share.max(1), 1)
                label, text = posterior.argmax(1), np.repeat(np.arange(j - i), counts)
                first = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (text[1:] != text[:-1])]))
                for t, k, n in zip(text[first], names[label[first]], np.diff(np.append(first, len(label)))):
                    runs[t].append({"lang": k, "words": n})
            run = pa.struct({"lang": pa.string(), "words": pa.int32()})
            columns = [*batch.slice(i, j - i).columns[:kept], pa.array(names[best], pa.string()), pa.array(score), pa.array(runs, pa.list_(run)), pa.array(model.familiarity(words))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:kept], "lang_pred", "score", "runs", "familiarity"])


def predict_languages(docs: DataFrame, model: WordTagger, keep_text: bool = False) -> DataFrame:
    """doc_id, lang_pred, score, runs and familiarity for every row of ``docs`` (doc_id, text); text too if asked for.

    ``lang_pred`` is the language with the largest share of the words'
    posteriors and ``score`` that share; ``runs`` lists the languages of
    consecutive words. As these only compare the learned languages with each
    other, ``familiarity`` says how far the text is in any of them. A text that is null or has no letter gets `und` and 0;
    so does every text if the model has learned no language. doc_id may be of
    any type. Other columns are ignored and repeated rows are kept.
    """
    docs, kept = docs.select("doc_id", "text"), 1 + keep_text
    run = T.StructType().add("lang", T.StringType()).add("words", T.IntegerType())
    schema = T.StructType(docs.schema.fields[:kept]).add("lang_pred", T.StringType()).add("score", T.DoubleType())
    return docs.mapInArrow(partial(_predict, model=model, kept=kept), schema.add("runs", T.ArrayType(run)).add("familiarity", T.DoubleType()))


def held_out() -> F.Column:
    """A third of the documents, by doc_id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = train_word_tagger(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "runs")
