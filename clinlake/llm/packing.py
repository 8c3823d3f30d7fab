"""Packing tokenized documents into training sequences of a fixed size.

Only lengths travel between machines, never token ids.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.tables import read_table, saved
from clinlake.llm.tokens import ENCODED_CHARS, text_encoder, tokenizer_file
from clinlake.llm.words import text_slices

END_ID = 1
SEQUENCE = 4096
OPEN_SEQUENCES = 4096
#: Pieces packed together by one task, at most about.
GROUP = 30_000


def best_fit(lengths: list[int], capacity: int, open_bins: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, placed one by one.

    The bits of ``spaces`` say which amounts of free space some open bin has,
    so the bin with the least sufficient space is the lowest set bit from the
    length on. At most ``open_bins`` stay open: the fullest closes first.
    """
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = still_open = made = 0
    bins, offsets = [], []

    def take(space: int) -> int:
        nonlocal spaces
        taken = by_space[space].pop()
        if not by_space[space]:
            spaces ^= 1 << space
        return taken

    for n in lengths:
        fits = spaces >> n << n
        if fits:
            space = (fits & -fits).bit_length() - 1
            chosen = take(space)
        else:
            if still_open == open_bins:
                take((spaces & -spaces).bit_length() - 1)
                still_open -= 1
            chosen, space = made, capacity
            made, still_open = made + 1, still_open + 1
        bins.append(chosen)
        offsets.append(capacity - space)
        if space > n:
            by_space[space - n].append(chosen)
            spaces |= 1 << (space - n)
        else:
            still_open -= 1
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for i, j in text_slices(texts, ENCODED_CHARS):
            ids, bounds = text_encoder(definition).encode(texts[i:j])
            rows = []
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), i):
                own = np.append(ids[a:b], end_id).astype("<u4")
                rows += [(k, n, s, len(x := own[s : s + size]), zlib.crc32(x)) for n, s in enumerate(range(0, len(own), size))]
            doc, piece, start, length, crc = zip(*rows)
            columns = [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def _pack(table: pa.Table, capacity: int, open_bins: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    bins, offsets = best_fit(table["length"].to_pylist(), capacity, open_bins)
    group = table["part"][0].as_py() << 32
    table = table.drop_columns("part").append_column("sequence_id", pa.array([group + b for b in bins], pa.int64()))
    return table.append_column("offset", pa.array(offsets, pa.int64()))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID, open_bins: int = OPEN_SEQUENCES) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    ``tokenizer`` is a definition in the tokenizers library's JSON. A document
    is its ids and ``end_id``; a null text has only the latter. Longer
    documents are cut into pieces of ``size``. Returns a row for each piece:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated rows
    are packed as often as they occur; other columns are ignored.

    Pieces are dealt at random to groups of about GROUP, or of fewer where many
    fill over half a sequence: each of those keeps one open until the short ones
    come. They are placed longest first, so a group wastes at most a few sequences.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select("doc_id", "text").mapInArrow(partial(_pieces, definition=tokenizer, size=size, end_id=end_id), schema)
    pieces = saved(pieces, "pieces")
    count, long = pieces.agg(F.count("*"), F.count_if((F.col("length") > size / 2) & (F.col("length") < size))).first()
    # The number of long pieces in a group varies by about its square root.
    groups = max(1, round(count / GROUP), math.ceil(long / max(1, open_bins - 4 * math.isqrt(open_bins))))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(lambda t: _pack(t, size, open_bins), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens of the word-level tokenizer."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
