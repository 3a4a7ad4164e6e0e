"""Token counts and token files against the tokenizers library over whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from inkwell.llm.pretokens import TextEncoder, read_definition
from inkwell.llm.token_counts import count_tokens
from inkwell.llm.wavelet import WaveletMatrix, store_and_read

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, n_tokens string"
# Made-up texts with special strings, odd white space, marks and letters outside Latin.
TEXTS = ["", None, "The dog's 42 toys, they'll <|endoftext|> x<|startoftext|>y", "a\x1cb\xa0c d\x0be",
         "Café CAFÉ İstanbul ſtraße ΣΑΣ 東京都 ½ ²x ʼn ́ z", "don't!!?? 'S 're...'t", "word " * 30_000,
         "x" * 5_000, "same", "same"]


def rows():
    return [(key, text, "clash") for key, text in enumerate(TEXTS)] + [(None, "no id", None)]


def expected(text):
    library = Tokenizer.from_file(TOKENIZER)
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_definition(TOKENIZER))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aZ'sStTd é́İſ9½ \n\x1c\x85<|>!’—", max_size=40))
def test_cached_ids_equal_the_library(encoder, text):
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encoder.tokenizer.encode(
        text, add_special_tokens=False).ids


def test_counts(spark):
    got = {row.doc_id: row for row in count_tokens(spark.createDataFrame(rows(), DOCS), TOKENIZER).collect()}
    assert len(got) == len(TEXTS) + 1
    for key, text in enumerate(TEXTS):
        n = len(expected(text))
        assert (got[key].n_tokens, got[key].over_limit) == (n, n > 2048), text
        assert got[key].n_bytes == len((text or "").encode())


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_with_tokenizers_that_keep_spaces(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = {row.doc_id: row.n_tokens for row in count_tokens(spark.createDataFrame(rows(), DOCS), path).collect()}
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        library = Tokenizer.from_file(path)
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
    assert all(got[key] == len(encode(text or "")) for key, text in enumerate(TEXTS))


def test_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame(rows()[::-1], DOCS)
    got = sorted(store_and_read(docs, TOKENIZER).collect(), key=lambda row: row.start)
    start = 0
    for row, (key, text) in zip(got, [(None, "no id"), *enumerate(TEXTS)], strict=True):
        ids = np.array([*expected(text), 1], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert store_and_read(empty, TOKENIZER).count() == 0
    assert count_tokens(empty, TOKENIZER).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_wavelet_matrix(values, start, end):
    ids = np.array(values, np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert matrix.decode().tolist() == values
    assert matrix.access(np.arange(len(ids))).tolist() == values
    start, end = min(start, len(ids)), min(end, len(ids))
    for token in {*values[:5], 2, 80_000}:
        found = [at for at in range(start, end) if values[at] == token]
        assert matrix.count(token, start, end) == len(found)
        assert matrix.positions(token, start, end).tolist() == found
