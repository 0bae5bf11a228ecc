from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from meterloom.llm import queries
from meterloom.llm.corpus import read_table
from meterloom.llm.token_counts import (
    MAX_TRIE_DEPTH,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)
from meterloom.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

SCORES = {
    "a": -3.0,
    "b": -3.1,
    "c": -4.3,
    "ab": -3.7,
    "bca": -5.9,
    "abcab": -12.2,
    "cc": -9.9,
}


def iter_segmentations(word: str):
    if not word:
        yield []
    for piece in filter(word.startswith, SCORES):
        yield from ([piece, *rest] for rest in iter_segmentations(word[len(piece) :]))


@given(st.lists(st.text("abc", max_size=10), max_size=20), st.sampled_from([3, 1000]))
@settings(deadline=None)
def test_counts_match_most_likely_segmentation(words, max_nodes):
    trie = PrefixTrie(UnigramVocabulary(SCORES), max_nodes)
    for word in words:
        best_segmentation = max(
            iter_segmentations(word), key=lambda pieces: sum(map(SCORES.get, pieces))
        )
        assert trie[word] == len(best_segmentation)


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramVocabulary(SCORES))
    assert [trie[word] for word in ("abca", "abcb", "ab", "abca")] == [2, 3, 1, 2]
    assert trie.nodes == 5


@pytest.mark.parametrize(
    "length", [MAX_TRIE_DEPTH, MAX_TRIE_DEPTH + 1, 2 * MAX_TRIE_DEPTH, 20_001]
)
def test_long_word_is_fully_counted_but_cached_only_to_max_depth(length):
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *SCORES.items()], 0, False)
    )
    word = "".join(random.Random(length).choices(list(SCORES), k=length))[:length]
    trie = PrefixTrie(UnigramVocabulary(SCORES))
    assert trie[word] == trie[word] == len(reference_tokenizer.encode(word).ids)
    assert trie.nodes == MAX_TRIE_DEPTH
    assert trie["ccabca"] == len(reference_tokenizer.encode("ccabca").ids)


def test_ties_and_unknown_characters():
    scores = {"a": -1.0, "aa": -2.0, "a温": -1.0}
    assert PrefixTrie(UnigramVocabulary(scores))["aa"] == 1
    assert PrefixTrie(UnigramVocabulary(scores))["温a温😀"] == 3
    assert (
        PrefixTrie(UnigramVocabulary(scores, byte_fallback=True))["温a温😀"]
        == 3 + 1 + 4
    )


def test_edge_case_rows_match_reference_unigram_tokenizer(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_vocabulary_path(queries.UNIGRAM_VOCABULARY_FILE)
    )
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram([*reserved_tokens, *vocabulary.scores.items()], 0, True)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (9, 'See e.g., "this".  Or (that), 5 m². So... www.example.com,\n  done.'),
    ]
    expected = [
        (i, len(reference_tokenizer.encode(f" {text}").ids) if text else 0)
        for i, text in rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), vocabulary, trie_nodes=5000
    )
    assert counts_df.select("doc_id", "n_tokens").collect() == expected
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_sample_corpus_token_count_is_close_to_sentencepiece(spark, small_exports):
    model = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.UNIGRAM_VOCABULARY_FILE)
    )
    texts = [
        row.text for row in read_table(spark, small_exports, "documents").collect()
    ]
    token_counts = [
        row.n_tokens
        for row in queries.document_token_counts(spark, small_exports).collect()
    ]
    assert len(token_counts) == len(texts)
    assert sum(token_counts) == pytest.approx(
        sum(map(len, model.encode(texts))), rel=0.06
    )
