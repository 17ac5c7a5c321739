"""Batch tokenization with public tokenizers, encoding each distinct text segment once.

The libraries take about a microsecond per byte. Natural text repeats words, so texts are split at safe token
boundaries, and only segments missing from the worker's cache are passed to the library. Splits occur before
a space or newline that follows a visible character, and before a period or comma that follows an ASCII
letter. A tokenizer for which these boundaries are unsafe is rejected at load time.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from porchlight.errors import ConfigurationError
from porchlight.llm import arrays

# Caching the token ids of this many short segments takes about 100 MB per worker.
MAX_CACHED_SEGMENTS = 690_000

_MAX_CACHED_SEGMENT_BYTES = 48
_SEGMENT_BATCH_SIZE = 32

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = " It's 10 p.m.,  McÉwan and\n\nZoë, too  \n said: 日本語 ok...\t "


@dataclass(frozen=True)
class Tokenizer(ABC):
    """Base tokenizer. Each worker builds the library object from `content`, the bytes of the tokenizer file."""

    content: bytes
    memory_segments: int = MAX_CACHED_SEGMENTS

    @classmethod
    def load(cls, path: str, **options: int) -> Self:
        tokenizer = cls(Path(path).read_bytes(), **options)
        if tokenizer.encode(pa.array([_PROBE_TEXT])).to_pylist() != list(
            tokenizer.encode_whole([_PROBE_TEXT])
        ):
            raise ConfigurationError(
                f"the tokens of {path} depend on more than the word that they are in"
            )
        return tokenizer

    def __getstate__(self) -> dict[str, object]:
        """Serialize only the dataclass fields for the executors, excluding cached properties."""
        return asdict(self)

    @abstractmethod
    def encode_whole(self, texts: list[str]) -> Iterable[list[int]]:
        """Return the library's token ids for each text exactly as given, without adding a prefix."""

    @property
    @abstractmethod
    def tokens(self) -> pa.Array:
        """The bytes of each token, indexed by id."""

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the same ids as `encode_whole`. Null texts have no ids, and invalid UTF-8 is decoded as U+FFFD."""
        data, offsets = arrays.flat_bytes(texts)
        boundaries = self.fresh_starts(data, offsets)
        segments = arrays.binary_array(data, boundaries).dictionary_encode()
        packed = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = arrays.flat_bytes(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    def fresh_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted segment boundaries in the concatenated texts, including the text offsets."""
        previous, current = data[:-1], data[1:]
        after_letter = (previous | 32) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
            previous > ord(" ")
        )
        is_boundary[1:-1] |= (
            (current == ord(".")) | (current == ord(","))
        ) & after_letter
        after_multibyte = 1 + np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80))
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], _UNICODE_SPACE_PREFIX_BYTES
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        cache = self._memory
        if len(cache) >= self.memory_segments:
            # Frequent segments are cached early, so evict the newest entries.
            for _ in range(len(cache) // 4):
                cache.popitem()
        packed = list(map(cache.get, segments))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _SEGMENT_BATCH_SIZE):
            batch_indices = cache_misses[start : start + _SEGMENT_BATCH_SIZE]
            texts = [
                segments[index].decode(errors="replace") for index in batch_indices
            ]
            for index, ids in zip(batch_indices, self._encode_segments(texts)):
                packed[index] = array("i", ids).tobytes()
                if (
                    len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES
                    and len(cache) < self.memory_segments
                ):
                    cache[segments[index]] = packed[index]
        return packed

    def _encode_segments(self, segments: list[str]) -> Iterable[list[int]]:
        return self.encode_whole(segments)

    @cached_property
    def _memory(self) -> dict[bytes, bytes]:
        return {}


@dataclass(frozen=True)
class ByteLevelTokenizer(Tokenizer):
    """Wraps a `tokenizers` JSON file. With `plain_specials`, special token strings are encoded as ordinary text."""

    plain_specials: bool = True

    def encode_whole(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    @cached_property
    def tokens(self) -> pa.Array:
        # Visible Latin-1 characters map to their own byte; code points from 256 up map to the remaining bytes.
        visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(visible_bytes)), start=256)
        )
        vocab = map(
            self._library.id_to_token,
            range(max(self._library.get_vocab().values()) + 1),
        )
        decoded = [
            (token or "").translate(byte_decoder).encode("latin-1", errors="replace")
            for token in vocab
        ]
        return pa.array(decoded, pa.large_binary())

    def _encode_segments(self, segments: list[str]) -> Iterable[list[int]]:
        """Encode segments. Plain words skip normalisation and pre-tokenization, which dominate the library's runtime."""
        tokenize = self._library.model.tokenize
        char_map = self._plain_spelling
        for segment in segments:
            if _PLAIN_WORD.fullmatch(segment):
                yield [token.id for token in tokenize(segment.translate(char_map))]
            else:
                yield from self.encode_whole([segment])

    @cached_property
    def _plain_spelling(self) -> dict[int, str]:
        """Translation table from each plain-word character to its normalised, pre-tokenized form."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def preprocess(text: str) -> str:
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return "".join(piece for piece, _ in pieces)

        return {
            code_point: preprocess(chr(code_point)) for code_point in range(256)
        } | {ord(" "): preprocess(" a")[:-1]}

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = self.plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class SentencePieceTokenizer(Tokenizer):
    """Wraps a `sentencepiece` BPE model, omitting the dummy prefix space it normally adds."""

    def encode_whole(self, texts: list[str]) -> Iterable[list[int]]:
        # A leading newline absorbs the dummy prefix and never merges with the text after it.
        prefix_length = len(self._library.encode("\n"))
        return (
            ids[prefix_length:]
            for ids in self._library.encode(
                [f"\n{text}" for text in texts], num_threads=1
            )
        )

    def fresh_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Keep only the boundaries that no token can span, since this model has no pre-tokenizer."""
        boundaries = super().fresh_starts(data, offsets)
        is_spanned = np.zeros(len(boundaries), bool)
        is_spanned[1:-1] = self._adjacent_in_a_token[
            data[boundaries[1:-1] - 1], data[boundaries[1:-1]]
        ]
        is_spanned[np.searchsorted(boundaries, offsets)] = False
        return boundaries[~is_spanned]

    @cached_property
    def tokens(self) -> pa.Array:
        def decode_piece(piece: str) -> bytes:
            byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return (
                bytes.fromhex(byte_match[1])
                if byte_match
                else piece.replace("▁", " ").encode()
            )

        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        return pa.array(map(decode_piece, pieces), pa.large_binary())

    @cached_property
    def _adjacent_in_a_token(self) -> np.ndarray:
        data, offsets = arrays.flat_bytes(self.tokens)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        adjacent = np.zeros((256, 256), bool)
        adjacent[data[inner_positions - 1], data[inner_positions]] = True
        # SentencePiece treats a literal whitespace marker (U+2581) in the input as a space.
        adjacent["▁".encode()[-1]] |= adjacent[ord(" ")]
        return adjacent

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)
