"""Greedy WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Each node of the vocabulary trie has a failure link (where matching resumes if the next byte has no
edge) and a failure pop count (the pieces completed by then). Counting therefore never backtracks or
materialises a piece. Each task runs the automaton vectorised over the distinct words of a block.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from gridstats.llm.frames import map_texts
from gridstats.llm.ragged import NOT_WHITESPACE, WHITESPACE, Ragged, byte_class
from gridstats.llm.trie import NO_NODE, ROOT, ByteTrie

CONTINUATION_PREFIX = "##"
WORD_BYTES = byte_class(
    set(range(256)) - set(WHITESPACE) - set(string.punctuation.encode())
)

# Words never contain a space, so it is an unambiguous trie prefix for continuation pieces.
_CONTINUATION_MARKER = b" "
# Vectorisation is not worth it for this few words, so the last, longest ones use a scalar loop.
_SMALL_BATCH_WORDS = 32


def load_wordpiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece notation. Any character may start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith("▁"):
            pieces.add(piece.lstrip("▁"))
        else:
            pieces.update([CONTINUATION_PREFIX + piece, piece[0]])
    return sorted(pieces - {""})


class LongestMatchCounter:
    """Counts WordPiece tokens per word. Continuation pieces in `vocabulary` start with `##`."""

    def __init__(self, vocabulary: Iterable[str]):
        keys = {_CONTINUATION_MARKER: -1}
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            piece_bytes = (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ).encode()
            if piece_bytes.split() == [piece_bytes]:
                keys[_CONTINUATION_MARKER * is_continuation + piece_bytes] = 1
        self.trie = ByteTrie(keys)
        edges = self._edges()
        self.between_pieces = edges.pop(ROOT << 8 | _CONTINUATION_MARKER[0])
        links = [NO_NODE] * len(self.trie)
        pops = [0] * len(self.trie)
        for edge, node in edges.items():
            parent, label = divmod(edge, 256)
            if self.trie.values[node] >= 0:
                links[node], pops[node] = self.between_pieces, 1
                continue
            fallback, n_pops = links[parent], pops[parent]
            while fallback != NO_NODE and fallback << 8 | label not in edges:
                fallback, n_pops = links[fallback], n_pops + pops[fallback]
            if fallback != NO_NODE:
                links[node], pops[node] = edges[fallback << 8 | label], n_pops
        self.links = np.array(links)
        self.pops = np.array(pops)
        self._tables = None

    def _edges(self) -> dict[int, int]:
        """Map `parent << 8 | label` to the child node for every edge, in breadth-first order."""
        keys = self.trie.parents[1:].astype(np.int64) << 8 | self.trie.labels[1:]
        return dict(zip(keys.tolist(), range(1, len(self.trie))))

    def count(self, words: Ragged) -> np.ndarray:
        """Return the piece count of each non-empty word, or 0 where greedy matching fails."""
        # The trailing space has no edge, so it triggers the final failure pops.
        terminated_words = words.with_last(_CONTINUATION_MARKER[0])
        totals = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        nodes = np.full(len(words), ROOT)
        positions = terminated_words.offsets[:-1]
        while len(active) > _SMALL_BATCH_WORDS:
            labels = terminated_words.values[positions]
            children = self.trie.step(nodes, labels)
            failed = children == NO_NODE
            totals[active[failed]] += self.pops[nodes[failed]]
            nodes = np.where(failed, self.links[nodes], children)
            positions = positions + ~failed
            totals[active[nodes == NO_NODE]] = 0
            finished = (nodes == self.between_pieces) & (
                labels == _CONTINUATION_MARKER[0]
            )
            pending = np.flatnonzero((nodes != NO_NODE) & ~finished)
            active = active[pending]
            nodes = nodes[pending]
            positions = positions[pending]
        for word_index, node, position in zip(active, nodes.tolist(), positions):
            suffix = terminated_words.values[
                position : terminated_words.offsets[word_index + 1]
            ].tobytes()
            totals[word_index] = self._finish(node, suffix, int(totals[word_index]))
        return totals

    def _finish(self, node: int, suffix: bytes, total: int) -> int:
        self._tables = self._tables or (
            self._edges(),
            self.links.tolist(),
            self.pops.tolist(),
        )
        edges, links, pops = self._tables
        for label in suffix:
            while node << 8 | label not in edges:
                if node == self.between_pieces and label == _CONTINUATION_MARKER[0]:
                    return total
                node, total = links[node], total + pops[node]
                if node == NO_NODE:
                    return 0
            node = edges[node << 8 | label]
        return total


def count_tokens(
    documents: DataFrame,
    vocabulary: Iterable[str],
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus `n_words`, `n_tokens` and `n_unknown`.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is its own word. Words are
    matched greedily with no length limit; a failed match counts as one unknown token. Null and
    empty texts have zero counts. Rows are processed independently, without a shuffle. Output
    columns replace existing columns of the same name.
    """
    counter = LongestMatchCounter(vocabulary)

    def compute_counts(texts: Ragged) -> list[np.ndarray]:
        words = texts.words(NOT_WHITESPACE, joining=WORD_BYTES)
        distinct_words, codes = words.spelling.distinct()
        piece_counts = counter.count(distinct_words)[codes]
        unknown_counts = words.sum_per_text(piece_counts == 0)
        return [
            words.counts,
            words.sum_per_text(piece_counts) + unknown_counts,
            unknown_counts,
        ]

    output_schema = "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"
    return map_texts(documents, text_col, compute_counts, output_schema, keep)
