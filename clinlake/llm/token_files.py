"""Token ids of a corpus in a compact binary format, and reading them back.

A file holds blocks of consecutive documents. Each block ranks its ids by
frequency and stores every rank in as few whole bytes as it needs, so the
frequent ids take one. The byte counts, two bits each, stand apart in control
bytes of four ranks; a table lookup per control byte decodes them. Spark writes
the blocks as rows of Parquet files, so a lost task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.llm.tables import read_table
from clinlake.llm.tokens import ENCODED_CHARS, text_encoder, tokenizer_file
from clinlake.llm.words import text_slices
from clinlake.session import run_folder

END_ID = 0
#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_IDS = 2_000_000

#: For each control byte, the bytes taken by its four values.
SIZES = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)])
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranking, control bytes, data bytes) of unsigned 32-bit ids; ranking lists the ids by falling frequency."""
    seen = pa.array(ids).dictionary_encode()
    place, distinct = seen.indices.to_numpy(), seen.dictionary.to_numpy()
    order = np.argsort(-np.bincount(place), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    values = rank[place]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that encode_ids was given."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes) - sizes
    from_each_byte = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=1)
    values = from_each_byte[starts] & _MASKS[sizes]
    return np.frombuffer(ranking, "<u4")[values]


FORMAT = "part int, block int, first long, doc_ids array<{id}>, lengths array<long>, ranking binary, control binary, data binary"


def _blocks(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    part, block, first = TaskContext.get().partitionId(), 0, 0
    docs, ids, lengths, size = [], [], [], 0

    def done(doc_ids: pa.Array) -> pa.RecordBatch:
        binary = [pa.array([x], pa.binary()) for x in encode_ids(np.concatenate(ids))]
        doc_list = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
        columns = [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()), doc_list, pa.array([lengths], pa.list_(pa.int64())), *binary]
        return pa.RecordBatch.from_arrays(columns, ["part", "block", "first", "doc_ids", "lengths", "ranking", "control", "data"])

    for batch in batches:
        texts = batch.column(1).to_pylist()
        for i, j in text_slices(texts, ENCODED_CHARS):
            found, bounds = text_encoder(definition).encode(texts[i:j])
            ids.append(np.insert(found, bounds[1:], end_id).astype(np.uint32))
            lengths += (np.diff(bounds) + 1).tolist()
            docs.append(batch.column(0).slice(i, j - i))
            size += len(ids[-1])
            if size >= block_ids:
                yield done(pa.concat_arrays(docs))
                block, first = block + 1, first + size
                docs, ids, lengths, size = [], [], [], 0
    if docs:
        yield done(pa.concat_arrays(docs))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write the ids to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a null text is empty. Rows without a
    doc_id come first, rows that repeat one follow each other by text. Other
    columns are left out.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    form = FORMAT.format(id=docs.schema["doc_id"].dataType.simpleString())
    ordered.mapInArrow(partial(_blocks, definition=tokenizer, end_id=end_id, block_ids=block_ids), form).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            first, doc_ids, lengths, *coded = (batch.column(c)[k] for c in ("first", "doc_ids", "lengths", "ranking", "control", "data"))
            lengths = lengths.values.to_numpy()
            ends = np.cumsum(lengths)
            ids = decode_ids(*(x.as_py() for x in coded), int(ends[-1]))
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            columns = [doc_ids.values, pa.array(ends - lengths + first.as_py()), pa.array(lengths), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: doc_id, start (ids before it), n_tokens and the ids' CRC-32."""
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("before")).drop("before", "part", "block")
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(_documents, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as token files with the byte-level tokenizer and read back."""
    path = run_folder(spark, "llm/token_files")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_documents(spark, path)
