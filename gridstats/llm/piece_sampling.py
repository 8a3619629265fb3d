"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo 2018).

A segmentation is drawn with probability proportional to the product of its pieces' probabilities,
each raised to `alpha`, by forward filtering and backward sampling over the lattice of all pieces.
The lattice splits into independent chunks wherever no piece spans two adjacent bytes. A task runs
the forward pass once per distinct chunk, then samples all its occurrences in a batch. Every random
number is a hash of the row's key and a byte position, so results are deterministic across
partitionings and reruns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import BLOCK_BYTES, Batches, column, map_batches, map_texts
from gridstats.llm.ragged import Ragged, lengths_to_offsets, mix64
from gridstats.llm.trie import NO_NODE, ROOT, ByteTrie

SPACE_MARK = "▁"
SPACE = ord(" ")
# A lattice takes about a hundred times the memory of its text.
LATTICE_BYTES = BLOCK_BYTES // 2


def _is_character_start(values: np.ndarray) -> np.ndarray:
    return values & 0xC0 != 0x80


@dataclass(frozen=True)
class _Lattice:
    """Forward-filtered lattices. A node's incoming edges are contiguous from `first_edges[node]`."""

    last_nodes: np.ndarray
    first_edges: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    cumulative: np.ndarray


class PieceModel:
    """The pieces of a SentencePiece model with byte fallback, and their probabilities.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so they are
    assigned Zipf probabilities. Texts are never normalised, which keeps decoding lossless.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {piece_id: piece for piece, piece_id in normal_pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = Ragged.from_texts(
            [id_to_bytes.get(piece_id) for piece_id in range(len(model))]
        )
        self.trie = ByteTrie(normal_pieces)
        self.adds_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)

        self.log_probabilities = np.array(
            [model.get_score(piece_id) for piece_id in range(len(model))]
        )
        if np.array_equal(self.log_probabilities, np.round(self.log_probabilities)):
            zipf = 1 / np.arange(1, len(model) + 1)
            self.log_probabilities = np.log(
                zipf / zipf[list(normal_pieces.values())].sum()
            )

        self.separable = np.tile(_is_character_start(np.arange(256)), 256)
        self.separable[
            [a << 8 | b for piece in normal_pieces for a, b in zip(piece, piece[1:])]
        ] = False

    def _matches(self, chunks: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of matching pieces for each byte length from 1 up."""
        values, matches = chunks.values, []
        chunk_ends = np.repeat(chunks.offsets[1:], chunks.lengths)
        is_boundary = np.append(_is_character_start(values), True)
        is_boundary[chunks.offsets] = True
        char_indices = np.cumsum(is_boundary)
        has_piece = np.zeros(char_indices[-1] + 1, bool)
        starts = np.arange(len(values))
        nodes = np.full(len(values), ROOT)
        while len(starts):
            length = len(matches) + 1
            nodes = self.trie.step(nodes, values[starts + (length - 1)])
            pieces = self.trie.values[nodes]
            matched = np.flatnonzero((nodes != NO_NODE) & (pieces >= 0))
            matches.append((match_starts := starts[matched], pieces[matched]))
            if length <= 4:
                is_single_char = is_boundary[match_starts + length] & (
                    char_indices[match_starts + length]
                    == char_indices[match_starts] + 1
                )
                has_piece[char_indices[match_starts[is_single_char]]] = True
            active = np.flatnonzero(
                (nodes != NO_NODE) & (starts + length < chunk_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]

        # Use byte fallback for characters that have no single-character piece.
        needs_fallback = ~has_piece[char_indices[:-1]]
        needs_fallback[matches[0][0]] = False
        fallback = (
            np.flatnonzero(needs_fallback),
            self.byte_ids[values[needs_fallback]],
        )
        matches[0] = tuple(np.concatenate(pair) for pair in zip(matches[0], fallback))
        return matches

    def _filter(self, chunks: Ragged, alpha: float) -> _Lattice:
        """Run forward filtering: sum path weights into each node and normalise its incoming edges."""
        # Nodes are ordered by depth, then by descending chunk length, so each depth is one slice.
        lengths = chunks.lengths
        chunk_ids = chunks.owners()
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        level_offsets = lengths_to_offsets(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        depths = np.arange(len(chunk_ids)) - chunks.offsets[chunk_ids]
        nodes_before = level_offsets[depths] + ranks[chunk_ids]
        nodes_after = level_offsets[depths + 1] + ranks[chunk_ids]

        in_degrees = np.zeros(level_offsets[-1], np.int64)
        edges_by_length = []
        for last_byte_offset, (starts, ids) in reversed(
            list(enumerate(self._matches(chunks)))
        ):
            targets = nodes_after[starts + last_byte_offset]
            edges_by_length.append(
                (targets, in_degrees[targets], nodes_before[starts], ids)
            )
            in_degrees[targets] += 1
        # Nodes with no incoming edge (e.g. inside a character) get a dummy so no slice is empty.
        first_edges = lengths_to_offsets(np.maximum(in_degrees, 1))
        sources, pieces = np.zeros((2, first_edges[-1]), np.int32)
        for targets, edge_indices, source_nodes, ids in edges_by_length:
            edge_indices += first_edges[targets]
            sources[edge_indices], pieces[edge_indices] = source_nodes, ids

        path_scores = (alpha * self.log_probabilities)[pieces]
        forward = np.zeros(level_offsets[-1])
        for low, high in zip(level_offsets[1:-1].tolist(), level_offsets[2:].tolist()):
            edges = slice(first_edges[low], first_edges[high])
            path_scores[edges] += forward[sources[edges]]
            starts = first_edges[low:high] - edges.start
            forward[low:high] = np.logaddexp.reduceat(path_scores[edges], starts)

        cumulative = np.zeros(len(path_scores), np.float32)
        running_totals = np.zeros(len(forward))
        for targets, edge_indices, _, _ in edges_by_length:
            running_totals[targets] += np.exp(
                path_scores[edge_indices] - forward[targets]
            )
            cumulative[edge_indices] = running_totals[targets]
        cumulative[first_edges[1:] - 1] = np.inf
        return _Lattice(
            level_offsets[lengths] + ranks, first_edges, sources, pieces, cumulative
        )

    def sample(self, texts: Ragged, seeds: np.ndarray, alpha: float) -> Ragged:
        """Sample piece ids for each text using its unsigned 64-bit seed."""
        if not len(texts.values):
            return Ragged(np.zeros(0, np.int32), texts.offsets)
        if self.adds_space:
            is_nonempty = texts.lengths > 0
            values = np.insert(texts.values, texts.offsets[:-1][is_nonempty], SPACE)
            texts = Ragged(values, lengths_to_offsets(texts.lengths + is_nonempty))
        byte_pairs = texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        chunks = texts.cut(np.append(True, self.separable[byte_pairs]))
        distinct, codes = chunks.spelling.distinct()
        lattice = self._filter(distinct, alpha)
        piece_lengths = self.spellings.lengths

        keys = (seeds - texts.offsets[:-1].view(np.uint64))[chunks.owners()]
        nodes = lattice.last_nodes[codes]
        positions = chunks.spelling.offsets[1:]
        sampled_ids = np.full(len(texts.values), -1, np.int32)
        while len(nodes):
            draws = mix64(keys + positions.view(np.uint64)) >> np.uint64(40)
            draws = draws.astype(np.float32) / 2**24
            edges = lattice.first_edges[nodes]
            pending = np.flatnonzero(lattice.cumulative[edges] <= draws)
            while len(pending):
                edges[pending] += 1
                pending = pending[lattice.cumulative[edges[pending]] <= draws[pending]]
            pieces = lattice.pieces[edges]
            nodes = lattice.sources[edges]
            positions = positions - piece_lengths[pieces]
            sampled_ids[positions] = pieces
            active = np.flatnonzero(nodes >= len(distinct))
            nodes = nodes[active]
            positions = positions[active]
            keys = keys[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return Ragged(sampled_ids[starts], np.searchsorted(starts, texts.offsets))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each list of ids to text. Control and unknown pieces produce no output."""
        if not ((ids.values >= 0) & (ids.values < len(self.spellings))).all():
            raise ValueError("an id is not in the model's vocabulary")
        piece_bytes = self.spellings.take(ids.values.astype(np.int64))
        texts = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        has_prefix_space = (texts.lengths > 0) & self.adds_space
        has_prefix_space[has_prefix_space] = (
            texts.values[texts.offsets[:-1][has_prefix_space]] == SPACE
        )
        values = np.delete(texts.values, texts.offsets[:-1][has_prefix_space])
        return Ragged(values, lengths_to_offsets(texts.lengths - has_prefix_space))


def sample_pieces(
    documents: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `piece_ids`, `n_pieces` and `lossless` to the columns in `keep` (all by default).

    With `alpha` 0 all segmentations are equally likely; a large value gives the most probable. The
    same `seed`, key and text always give the same ids, even for duplicate rows and null keys, so
    pass the epoch as `seed`. `lossless` is true if the ids decode back to the original text.
    Null and empty texts have no pieces. Output columns replace existing columns of the same name.
    """

    def sample_block(texts: Ragged, seeds: pa.Array) -> list:
        ids = model.sample(texts, seeds.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(model.decode(ids).to_binary(), texts.to_binary())
        return [ids.to_lists(), ids.lengths, lossless]

    result_schema = "piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN"
    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), column(key_col).cast("string"))
    return map_texts(
        documents,
        text_col,
        sample_block,
        result_schema,
        keep,
        [row_seed],
        LATTICE_BYTES,
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "text"
) -> DataFrame:
    """Decode the piece ids in `ids_col` into `text_col`, replacing that column if it exists.

    A null or empty list gives an empty text, and null ids are skipped. An id outside the vocabulary
    is an error, since it shows that the wrong model is in use.
    """
    passthrough_cols = [name for name in df.columns if name.lower() != text_col.lower()]
    source_df = df.select(
        *map(column, passthrough_cols), F.array_compact(column(ids_col))
    )
    temp_cols = [f"_{index}" for index in range(len(passthrough_cols) + 1)]
    source_df = source_df.toDF(*temp_cols)

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            *passthrough_arrays, id_lists = batch.columns
            texts = (
                model.decode(Ragged.from_lists(id_lists)).to_binary().cast(pa.binary())
            )
            yield pa.record_batch([*passthrough_arrays, texts], temp_cols)

    schema = source_df.withColumn(temp_cols[-1], F.lit(None).cast("binary")).schema
    decoded_df = map_batches(source_df, decode_partition, schema)
    return decoded_df.withColumn(
        temp_cols[-1], F.col(temp_cols[-1]).cast("string")
    ).toDF(*passthrough_cols, text_col)
