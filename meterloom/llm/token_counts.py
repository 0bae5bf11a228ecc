"""Count tokens under a unigram language model, caching Viterbi scores in a prefix trie.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens are
therefore inserted into a trie, each node's forward score is computed once for all pre-tokens with
that prefix, and the token count is stored at the pre-token's terminal node. Each worker maintains
its own trie, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.sharing import broadcast

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
PRE_TOKEN_PATTERN = re.compile(
    r" *+(?:[^\W\d_¹²³]++(?:[^ \n.,][^ \n]*+)?|[^ \n]++)| +|\n"
)

# Unknown characters get the lowest piece score minus this penalty, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
NUM_CODE_POINTS = 0x110000

# A trie of this size takes about 250 MB.
MAX_TRIE_NODES = 1_350_000

# Longer prefixes are rarely shared, so they are scored without being cached.
MAX_TRIE_DEPTH = 256


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces, written with literal spaces, and their log-probabilities.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model.

        BPE models use integer ranks as scores. Their probabilities are estimated with Zipf's law
        instead, so the resulting token counts only approximate those of the original model.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = [model.get_score(i) for i in normal_ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(normal_ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        pieces = (model.id_to_piece(i).replace(SPACE_MARK, " ") for i in normal_ids)
        return cls(dict(zip(pieces, scores)), any(map(model.is_byte, ids)))


class PrefixTrie(dict):
    """Maps each pre-token to its token count, computed and cached on first lookup.

    The trie is reset once it exceeds `max_nodes`, and only a prefix of a very long pre-token is
    cached. Both limits bound memory usage without affecting results.
    """

    def __init__(
        self, vocabulary: UnigramVocabulary, max_nodes: int = MAX_TRIE_NODES
    ) -> None:
        super().__init__()
        self._max_nodes = max_nodes
        self._depth = max([MAX_TRIE_DEPTH, *map(len, vocabulary.scores)])
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Include the suffixes of each piece so that the backward scan can stop at the first miss.
        suffixes = (
            piece[i:] for piece in vocabulary.scores for i in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(vocabulary.scores)
        self._start_afresh()

    @property
    def nodes(self) -> int:
        return len(self._children)

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._forward, self._tokens = array("d", [0.0]), array("q", [0])

    def __missing__(self, pre_token: str) -> int:
        if len(self._children) > self._max_nodes:
            self._start_afresh()
        children, node, path = self._children, 0, [0]
        for character in pre_token[: self._depth]:
            edge = node * NUM_CODE_POINTS + ord(character)
            if (node := children.get(edge)) is None:
                children[edge] = node = self._add_node(pre_token, path)
            path.append(node)
        if len(pre_token) > self._depth:
            return self._count_beyond_depth(pre_token, path)
        self[pre_token] = count = self._tokens[node]
        return count

    def _count_beyond_depth(self, pre_token: str, path: list[int]) -> int:
        """Count tokens past the maximum trie depth, keeping only scores in the lookback window."""
        forward_scores = self._forward
        token_counts = self._tokens
        depth = self._depth
        num_cached = len(token_counts)
        for offset in range(depth, len(pre_token), depth):
            window = pre_token[offset - depth : offset + depth]
            while len(path) <= len(window):
                path.append(self._add_node(window, path))
            for values in (forward_scores, token_counts):
                values[num_cached:] = array(
                    values.typecode, [values[node] for node in path[depth:]]
                )
            path = list(range(num_cached, len(token_counts)))
        count = token_counts[-1]
        del forward_scores[num_cached:], token_counts[num_cached:]
        return count

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add the next node after `path`, scored from its ancestors, and return its index."""
        forward_scores = self._forward
        token_counts = self._tokens
        get_score = self._endings.get
        end = len(path)
        best_score = -math.inf
        count = 0
        last_char = pre_token[end - 1]
        if get_score(last_char, best_score) == best_score:
            best_score = forward_scores[path[-1]] + self._unknown
            count = token_counts[path[-1]] + (
                len(last_char.encode()) if self._byte_fallback else 1
            )
        for start in range(end - 1, -1, -1):
            if (score := get_score(pre_token[start:end])) is None:
                break
            if (score := score + forward_scores[path[start]]) >= best_score:
                best_score = score
                count = token_counts[path[start]] + 1
        forward_scores.append(best_score)
        token_counts.append(count)
        return len(token_counts) - 1


def pre_tokenize(text: str) -> list[str]:
    """Prepend a space, then split the text into words (with their leading spaces) and newlines.

    A period or comma after a word's letters starts a new pre-token, since SentencePiece does not
    learn pieces across that boundary.
    """
    return (
        PRE_TOKEN_PATTERN.findall(f" {text.replace(SPACE_MARK, ' ')}") if text else []
    )


def count_tokens(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens` per row, including duplicates and null ids.

    `n_tokens` is the length of the full text's most likely segmentation. Ties are broken in favour
    of the longer final piece. Null or empty texts have zero tokens.
    """
    trie = broadcast(documents.sparkSession, PrefixTrie(vocabulary, trie_nodes))

    @F.arrow_udf("n_pre_tokens bigint, n_tokens bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        get_token_count = trie.value.__getitem__
        pre_tokenized = (pre_tokenize(text.as_py()) for text in texts)
        counts = [
            (len(words), sum(map(get_token_count, words))) for words in pre_tokenized
        ]
        return pa.array(
            counts, pa.struct({"n_pre_tokens": pa.int64(), "n_tokens": pa.int64()})
        )

    return select_id_and_text(documents).select(
        "doc_id", F.inline(F.array(count_tokens_udf("text")))
    )
