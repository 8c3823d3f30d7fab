"""Tokenization, token files and packing against the tokenizers library used plainly."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinlake.llm.packing import best_fit, pack_documents
from clinlake.llm.tables import read_table
from clinlake.llm.token_files import decode_ids, encode_ids, read_token_documents, write_token_files
from clinlake.llm.tokens import TextEncoder, tokenizer_file

# Made-up rows: null, empty and blank texts, a repeated row, a long text and odd characters.
ROWS = [(3, None), (1, ""), (2, " \n\t "), (5, "It's 12.5% — don’t! <|endoftext|> "), (5, "It's 12.5% — don’t! <|endoftext|> "), (4, "long words " * 900), (-7, "a  b \n c")]


def plain(name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    encoder, expected = TextEncoder(tokenizer_file(name)), plain(name)
    pieces = st.sampled_from([" ", "  ", "\n", "\t", " ", " ", "\u0085", "　", "'s", "’", "The", "café", "é", "1", "42", "...", "—", "\x1c", "ß", "日本", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.text(max_size=12), st.lists(pieces, max_size=12).map("".join)), max_size=5))
    def check(texts):
        ids, bounds = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [expected(t) for t in texts]

    check()


@pytest.mark.parametrize("name, end", [("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)])
def test_special_token_in_a_text_is_one_id(name, end):
    ids, _ = TextEncoder(tokenizer_file(name)).encode(["one<|endoftext|>two <|endoftext|>"])
    assert ids.tolist().count(end) == 2


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=400))
def test_ids_round_trip(ids):
    assert decode_ids(*encode_ids(np.array(ids, np.uint32)), len(ids)).tolist() == ids


def test_ids_with_many_ranks_round_trip():
    ids = np.random.default_rng(0).permutation(np.arange(70_001, dtype=np.uint32)).repeat(2)
    assert (decode_ids(*encode_ids(ids), len(ids)) == ids).all()


@pytest.mark.parametrize("block_ids", [10, 10**6])
def test_token_files(spark, tmp_path, block_ids):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"), block_ids=block_ids)
    got = sorted(tuple(r) for r in read_token_documents(spark, str(tmp_path / "ids")).collect())
    start, expected, encode = 0, [], plain("byte_bpe_50k.json")
    for doc_id, text in sorted(ROWS, key=lambda r: r[0]):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == sorted(expected)


def test_token_files_of_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"))
    assert read_token_documents(spark, str(tmp_path / "ids")).count() == 0


def test_best_fit_closes_the_fullest():
    assert best_fit([6, 5, 4, 5], 10, 2) == ([0, 1, 0, 1], [0, 0, 6, 5])
    # With one open bin, the first closes when the second opens and 4 no longer fits there.
    assert best_fit([6, 5, 4, 5], 10, 1) == ([0, 1, 1, 2], [0, 0, 5, 0])


def check_packing(rows, docs, encode, size):
    by_doc, bins = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    for doc_id, text in docs:
        ids = np.array([*encode(text), 1], "<u4")
        expected = [(n, s, len(ids[s : s + size]), zlib.crc32(ids[s : s + size])) for n, s in enumerate(range(0, len(ids), size))]
        assert set(expected) == {(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[doc_id]}
    return len(bins)


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, length int, sequence_id string")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=64).collect()
    assert len([r for r in rows if r.doc_id == 5 and r.piece == 0]) == 2
    check_packing(rows, ROWS, plain("word_bpe_49k.json"), 64)
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_many_long_pieces_is_tight(spark):
    docs = spark.createDataFrame([(i, "a " * (i % 63)) for i in range(1260)], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=64, open_bins=100).collect()
    assert len(rows) == 1260
    assert len({r.sequence_id for r in rows}) <= 1.06 * sum(r.length for r in rows) / 64


def test_packing_documents_table_is_tight(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    used = check_packing(rows, [(r.doc_id, r.text) for r in docs.collect()], plain("word_bpe_49k.json"), 4096)
    assert used <= -(-sum(r.length for r in rows) // 4096) + 1
