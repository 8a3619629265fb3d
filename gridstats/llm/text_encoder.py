"""Encode text to token ids with the `tokenizers` library, caching results for repeated words."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridstats.llm.ragged import Ragged, byte_class, lengths_to_offsets

MAX_CACHE_BYTES = 8 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
_LETTERS = set(string.ascii_letters.encode())
# An optional space followed by Latin or Cyrillic letters. The pre-tokenizer never splits these.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
        for b in range(256)
    ],
    "<u2",
)
# This byte never occurs in valid UTF-8, so it can delimit the words batched into one call.
_SEPARATOR = 0xFF
_CHUNKS_PER_CALL = 48


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the default split and no options that make chunking unsafe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )

    def is_simple_added_token(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        content = token["content"]
        return (
            content[0] in string.punctuation
            and " " not in content
            and not is_context_dependent
        )

    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys()
        >= set(map(chr, _ALPHABET))
        >= set("".join(model["vocab"]))
        and sum(chr(_SEPARATOR) in token for token in model["vocab"]) == 1
        and all(map(is_simple_added_token, config["added_tokens"]))
    )


class TextEncoder:
    """Encodes valid UTF-8 texts using a tokenizer file, without adding special tokens.

    A plain byte-level tokenizer never merges across the space before a word, or between a letter
    and the punctuation after it. Texts are split into chunks at those boundaries, and each task
    encodes only the chunks missing from its cache. The result matches encoding each text whole,
    which is the fallback for all other tokenizers.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(self._definition)
        self._is_plain = _is_plain_byte_level(config)
        if not self._is_plain:
            return
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        added_bytes = set(b"".join(added_tokens.values()))
        added_first_bytes = {text[0] for text in added_tokens.values()}
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        } | added_tokens
        self._token_bytes = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        self._word_starts = byte_class(
            set(range(256)) - _MAY_START_SPACE - added_first_bytes
        )
        self._marks = byte_class(set(range(128)) - _LETTERS - added_bytes)
        codepoint_to_byte = dict(zip(_ALPHABET.tolist(), range(256)))
        pieces = [
            text.translate(codepoint_to_byte).encode("latin-1")
            for text in config["model"]["vocab"]
        ]
        byte_pairs = {
            pair
            for piece in [*pieces, *added_tokens.values()]
            for pair in pairwise(piece)
        }
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[tuple(zip(*byte_pairs))] = True
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._coded = pa.array([], pa.list_(pa.int32()))

    def _encode(self, chunks: list[str]) -> list[int]:
        """Encode each chunk independently and return the concatenated token ids."""
        return self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        ).ids

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode single words directly with the BPE model, as they need no pre-tokenization."""
        terminated_words = Ragged.from_texts(words).with_last(_SEPARATOR)
        byte_level_text = (
            _ALPHABET[terminated_words.values].tobytes().decode("utf-16-le")
        )
        batch_offsets = [
            *terminated_words.offsets[:-1:_CHUNKS_PER_CALL].tolist(),
            len(byte_level_text),
        ]
        token_batches = map(
            self._tokenizer.model.tokenize,
            (byte_level_text[a:b] for a, b in pairwise(batch_offsets)),
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(token_batches)), np.int32
        )
        is_separator = ids == self._tokenizer.token_to_id(chr(_SEPARATOR))
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    def _encode_others(self, chunks: pa.Array) -> Ragged:
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode, batches)), np.int32)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return Ragged(
            ids, np.searchsorted(byte_offsets, Ragged.from_texts(chunks).offsets)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunks = chunks.cast(pa.large_string())
        is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._encode_others(chunks.filter(~is_word)).to_lists()
        word_ids = self._encode_words(chunks.filter(is_word)).to_lists()
        indices = (
            np.where(is_word, len(other_ids) + np.cumsum(is_word), np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([other_ids, word_ids]).take(indices)

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the bytes before which a text can be split without changing its ids."""
        values = texts.values
        is_letter = texts.is_in(byte_class(_LETTERS))
        is_word_start = np.append(texts.is_in(self._word_starts), False)
        is_word_start[texts.offsets] = False
        split_mask = (values == ord(" ")) & is_word_start[1:]
        split_mask[1:] |= is_letter[:-1] & texts.is_in(self._marks)[1:]
        # Also split words next to a letter in U+00C0..U+00FF if no token spans that boundary.
        accented = np.flatnonzero(values[:-2] == 0xC3)
        accented = accented[~np.isin(values[accented + 1], list("×÷".encode()))]
        boundaries = np.append(accented[is_letter[accented - 1]], accented + 2)
        split_mask[
            boundaries[~self._spanned[values[boundaries - 1], values[boundaries]]]
        ] = True
        return split_mask

    def __call__(self, texts: Ragged) -> Ragged:
        if not self._is_plain:
            ids = [
                self._encode([text.decode()]) for text in texts.to_binary().to_pylist()
            ]
            return Ragged.from_lists(pa.array(ids, pa.list_(pa.int32())))
        chunks = texts.cut(self._cuts(texts))
        if self._chunks.nbytes > MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        # Dictionary encoding orders values by first occurrence, so uncached chunks come last.
        dict_array = pa.concat_arrays(
            [self._chunks, chunks.spelling.to_binary()]
        ).dictionary_encode()
        new_ids = self._encode_chunks(dict_array.dictionary[n_cached:])
        self._chunks, self._coded = dict_array.dictionary, pa.concat_arrays(
            [self._coded, new_ids]
        )
        ids_per_chunk = Ragged.from_lists(
            self._coded.take(dict_array.indices[n_cached:])
        )
        return Ragged(ids_per_chunk.values, ids_per_chunk.offsets[chunks.offsets])
