from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterloom.llm import queries, simple8b, tokenizing
from meterloom.llm.corpus import read_table
from meterloom.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from meterloom.llm.token_files import TokenFile, read_token_files, write_token_files
from meterloom.llm.tokenizing import DocumentEncoder, pack_ids, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)

RUNS = st.tuples(st.integers(0, 32), st.integers(1, 300))


@given(st.lists(RUNS, min_size=1, max_size=8), st.integers(1, 600))
@settings(deadline=None)
def test_simple8b_round_trips_token_ids(runs, block_size):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(0, 2**bits, count, np.uint32) for bits, count in runs]
    )
    ids_per_block = np.diff(np.arange(0, len(ids), block_size), append=len(ids))
    words, words_per_block = simple8b.encode(ids, ids_per_block)
    assert words_per_block.sum() == len(words)
    assert (
        simple8b.decode(words, words_per_block, ids_per_block).tolist() == ids.tolist()
    )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_exactly_one_word(selector):
    count = simple8b.VALUES_PER_WORD[selector]
    width = simple8b.BIT_WIDTHS[selector]
    values = np.full(count, 2 ** min(width, 32) - 1, np.uint32)
    words, _ = simple8b.pack(values, np.array([count]))
    assert [word % 16 for word in words.tolist()] == [selector]
    assert simple8b.unpack(words)[0].tolist() == values.tolist()


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    ids = np.array([2] * 14 + [2**32 - 1] + [2] * 15, np.uint32)
    words, words_per_block = simple8b.encode(ids, np.array([30]))
    assert len(words) == 2
    assert (
        simple8b.decode(words, words_per_block, np.array([30])).tolist() == ids.tolist()
    )


@pytest.fixture(scope="module")
def encoders():
    path = resolve_vocabulary_path(TOKENIZER_FILE)
    return DocumentEncoder(path, EOS_TOKEN_ID), Tokenizer.from_file(path)


@given(
    st.text(tokenizing.LETTERS + 40 * f"{tokenizing.PUNCTUATION} \n's1\u0301")
    | st.text()
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(encoder.encode(pa.array([text]))) == [
        pack_ids([*expected, EOS_TOKEN_ID])
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_ids_match_reference_for_each_tokenizer_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 7)
    encoder = DocumentEncoder(resolve_vocabulary_path(name), EOS_TOKEN_ID)
    texts = [t for _, t in EDGE_CASE_ROWS]
    assert list(encoder.encode(pa.array(texts))) == get_reference_token_ids(texts, name)


def test_token_file_supports_random_access_by_document(spark, tmp_path):
    rows = [(i, generate_text(i, 200)) for i in range(5)]
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_vocabulary_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.s8b"))
    token_file = TokenFile(pa.BufferReader(content))
    assert [
        token_file.ids(*token_file.bounds[3:5]).tobytes()
    ] == get_reference_token_ids([rows[3][1]])
    assert len(content) < 2.5 * token_file.bounds[-1]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-8]))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_stored_ids_match_reference(spark, exports):
    rows = sorted(read_table(spark, exports, "documents").collect())
    ids = get_reference_token_ids(row.text for row in rows)
    token_counts = [len(token_bytes) // 4 for token_bytes in ids]
    offsets = accumulate([0, *token_counts])
    expected = zip(
        (row.doc_id for row in rows), offsets, token_counts, map(zlib.crc32, ids)
    )
    assert sorted(queries.stored_token_ids(spark, exports).collect()) == list(expected)
