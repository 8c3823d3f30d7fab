"""Spelling variants: words one letter away from a much more frequent word.

Words that differ by one inserted, deleted or replaced letter share their first
or their last half. Words with a common half meet in a block, whose vocabulary
is indexed by one bitset for each position and letter. Word-parallel
recurrences over the positions then track, for every word at once, which
others agree with it so far without an error and with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.blocks import paired_blocks, whole_blocks
from clinlake.llm.tables import saved

#: Words in a block at least, and most words with a common half that are not split up.
LEAST, MOST = 512, 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in ``text`` with A to Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("([a-zÀ-ÿ]+)"), F.lit(1))


def one_error_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with ``words[j]`` one letter longer than ``words[i]``, or as long, and one error away."""
    lengths = np.array([len(w) for w in words])
    n, width = len(words), int(lengths.max(initial=0))
    letters, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    # Letters are numbered from 1; 0 fills up the shorter words.
    grid = np.zeros((width + 1, n), np.int32)
    owner = np.repeat(np.arange(n), lengths)
    grid[np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths), owner] = codes + 1
    numbers = np.arange(len(letters) + 1, dtype=np.int32)[:, None]

    def index(position: int) -> np.ndarray:
        """For each letter, the bitset of the words that have it at ``position``."""
        bits = np.zeros((len(numbers), -(-n // 64) * 64), bool)
        bits[:, :n] = grid[position] == numbers
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    here = index(0)
    equal = np.full((n, here.shape[1]), ~np.uint64(0))
    replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
    for i in range(width):
        after = index(i + 1)
        same, shifted = here[grid[i]], after[grid[i]]
        inserted = (inserted | equal) & shifted
        replaced = (replaced & same) | (equal & ~same)
        equal &= same
        here = after
    near = (replaced | inserted) & ~equal
    i, word = np.nonzero(near)
    hits = np.unpackbits(near[i, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, bit = np.nonzero(hits)
    i, j = i[hit], word[hit] * 64 + bit
    found = (j < n) & (lengths[np.minimum(j, n - 1)] >= lengths[i])
    return i[found], j[found]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) for all near words that share the key of a block."""
    for table in whole_blocks(batches, LEAST):
        _, where, times = np.unique(table["block"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(times[where] > 1))
        longer = table["longer"].to_numpy()
        # Long words get a block for each length, so that short ones are not filled up to theirs.
        classes = np.where(longer > 64, longer, 0)
        for size in np.unique(classes):
            rows = table.filter(pa.array(classes == size))
            words, counts = rows["word"], rows["n"]
            block, part, mixed, suffix, longer_one = (rows[c].to_numpy() for c in ("block", "part", "mixed", "suffix", "longer"))
            text = words.to_pylist()
            i, j = one_error_pairs(text)
            lengths = np.array([len(w) for w in text])
            good = (block[i] == block[j]) & (lengths[j] == longer_one[i]) & (~mixed[i] | (part[i] != part[j]))
            i, j = i[good], j[good]
            # A pair that shares both halves counts where it shares the first.
            half = longer_one[i] // 2
            twice = np.fromiter((s and text[a][:h] == text[b][:h] for a, b, h, s in zip(i, j, half, suffix[i])), bool, len(i))
            i, j = i[~twice], j[~twice]
            # Words of equal length find each other; a longer one is found by the shorter only.
            back = lengths[j] > lengths[i]
            a, b = np.concatenate([i, j[back]]), np.concatenate([j, i[back]])
            if len(a):
                columns = [words.take(pa.array(a)), words.take(pa.array(b)), counts.take(pa.array(b))]
                yield from pa.table(columns, ["word", "near", "near_n"]).combine_chunks().to_batches()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of words that are one error apart: (word, near, near_n).

    ``vocabulary`` has distinct words of two letters or more and their counts n.
    """
    length = F.length("word")
    keys = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        for suffix, affix in ((False, F.substr("word", F.lit(1), half)), (True, F.substr("word", length - half + 1, half))):
            keys.append(F.struct(longer.alias("longer"), F.lit(suffix).alias("suffix"), affix.alias("affix")))
    rows = vocabulary.select("word", "n", F.explode(F.array(*keys)).alias("k")).select("word", "n", "k.longer", "k.suffix", F.xxhash64("k").alias("key"))
    blocks = paired_blocks(rows, F.col("word"), MOST)
    blocks = blocks.repartition("block").sortWithinPartitions("longer", "block")
    return blocks.mapInArrow(_near_words, "word string, near string, near_n long")


def followed(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms: (word, root). ``forms`` has word and form, without circles."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary with the usual form of each variant: (word, form, root, n, n_near, form_n).

    ``words`` has a row with ``word`` for each occurrence; nulls and other
    columns are ignored. Words with fewer letters or occurrences than asked for
    are left out. A word's form is the most frequent word one error away (ties:
    the first in code-point order) if it is ``ratio`` times as frequent, else
    null. ``root`` is where the forms of forms end, the word itself if it has
    none; n_near counts the words one error away.
    """
    vocabulary = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(vocabulary.where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = saved(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")
        ),
        "variants",
    )
    roots = followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
