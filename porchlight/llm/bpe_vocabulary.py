"""Byte-level BPE vocabulary: pre-tokenizes text into pieces and applies BPE merges within each piece."""

from __future__ import annotations

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from porchlight.errors import SchemaError
from porchlight.llm import arrays
from porchlight.llm.words import is_continuation, leading_bytes, decode_multibyte_chars

# The pre-tokenization regex that `piece_starts` implements, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Sentinel used in per-byte arrays for a byte that does not start a token.
INSIDE_TOKEN = -1

_SPACE, _LETTER, _NUMBER = 1, 2, 3
_NO_MERGE = np.iinfo(np.int32).max
_SHORT_FRAGMENT = 64


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id. Ids are also merge ranks: the adjacent pair with the lowest merged id merges first.

    Merging a token's bytes must produce that token, as it does in any BPE-trained vocabulary.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    character_kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its id per line."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise SchemaError("a byte-level vocabulary needs a token for every byte")
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ids = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens, byte_ids, pairs, merged_ids.astype(np.int32), _character_kinds()
        )

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of where `SPLIT_PATTERN` matches start, plus an entry for the end of the data."""
        char_class = self._kind_of_bytes(data)
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        after_space = 1 + np.flatnonzero(
            (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~starts[1:-1]
        )
        starts[:-1] |= arrays.is_run_start(char_class)
        # Split off the last character of a whitespace run. If it is an ASCII space, it prefixes the next piece.
        last_space = after_space - 1
        for _ in range(2):
            last_space -= is_continuation(data[last_space])
        starts[last_space] = True
        starts[after_space[data[last_space] == ord(" ")]] = False
        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        remaining_bytes = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
        )
        lookahead = leading_bytes(data, apostrophes, remaining_bytes)
        for contraction in _CONTRACTIONS:
            matches = apostrophes[
                lookahead % 256 ** len(contraction)
                == int.from_bytes(contraction, "little")
            ]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        return starts

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode fragments independently. Return the id of the token starting at each byte, or `INSIDE_TOKEN`."""
        fragments = arrays.binary_array(data, offsets).dictionary_encode()
        data, offsets = arrays.flat_bytes(fragments.dictionary)
        token_at = np.full(len(data), INSIDE_TOKEN, np.int32)
        lengths = np.diff(offsets)
        self._merge_in_lockstep(data, offsets[:-1], lengths, token_at)
        for fragment_idx in np.flatnonzero(lengths > _SHORT_FRAGMENT):
            start, end = offsets[fragment_idx : fragment_idx + 2]
            token_at[start:end] = self._merge_with_heap(data[start:end])
        return arrays.flat_bytes(
            arrays.binary_array(token_at, offsets).take(fragments.indices)
        )[0].view(np.int32)

    def _merge_in_lockstep(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Encode short fragments into `out`, vectorising each merge across fragments with the same token count."""
        max_width = min(lengths.max(initial=0), _SHORT_FRAGMENT)
        row_starts = starts[:0]
        ids = np.zeros((0, max_width), np.int32)
        candidates = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_bytes = data[new_starts[:, None] + np.arange(width)]
            new_candidates = self._byte_merges[
                new_bytes, np.roll(new_bytes, -1, axis=1)
            ]
            row_starts = np.concatenate([row_starts, new_starts])
            ids = np.vstack([ids, self.byte_ids[new_bytes]])
            candidates = np.vstack([candidates, new_candidates])
            candidates[:, -1] = _NO_MERGE
            merge_pos = candidates.argmin(axis=1)
            merged_ids = candidates[np.arange(len(ids)), merge_pos]
            done = merged_ids == _NO_MERGE
            sizes = self._token_sizes[ids[done]]
            out[row_starts[done, None] + sizes.cumsum(axis=1) - sizes] = ids[done]
            if width == 1:
                return
            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None])
            row_starts = row_starts[~done]
            merge_pos = merge_pos[~done]
            merged_ids = merged_ids[~done]
            ids = ids[keep_mask].reshape(-1, width - 1)
            candidates = candidates[keep_mask].reshape(-1, width - 1)
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged_ids
            # At either end of a row, the wrapped-around pair lands in the last column, which is never a candidate.
            candidates[rows, merge_pos - 1] = self._merged(
                ids[rows, merge_pos - 1], merged_ids
            )
            candidates[rows, merge_pos] = self._merged(
                merged_ids, ids[rows, (merge_pos + 1) % (width - 1)]
            )

    def _merge_with_heap(self, fragment: np.ndarray) -> list[int]:
        """Encode a long fragment with a min-heap, avoiding the quadratic cost of rescanning it for each merge."""
        ids = self.byte_ids[fragment].tolist()
        size = len(fragment)
        merges = self._merges
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_merged_id(pos: int) -> int | None:
            return (
                merges.get(ids[pos] << 32 | ids[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < size
                else None
            )

        heap = sorted(
            (merged_id, pos)
            for pos in range(size)
            if (merged_id := get_merged_id(pos)) is not None
        )
        while heap:
            merged_id, pos = heapq.heappop(heap)
            if get_merged_id(pos) != merged_id:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = merged_id, INSIDE_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (merged_id := get_merged_id(neighbour)) is not None:
                    heapq.heappush(heap, (merged_id, neighbour))
        return ids

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.merged_ids[indices], _NO_MERGE
        )

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of the code point that each byte belongs to."""
        char_class = self.character_kinds[data]
        char_starts, sizes, code_points = decode_multibyte_chars(data)
        positions = np.minimum(arrays.concat_ranges(char_starts, sizes), len(data) - 1)
        char_class[positions] = np.repeat(
            self.character_kinds.take(code_points, mode="clip"), sizes
        )
        return char_class

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.diff(arrays.flat_bytes(self.tokens)[1])

    @cached_property
    def _byte_merges(self) -> np.ndarray:
        return self._merged(self.byte_ids[:, None], self.byte_ids)

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged_ids.tolist()))


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Character classes depend on the Unicode version. Rank files target tiktoken, so this uses tiktoken's own regex
    engine: an encoding whose pattern is a single class keeps only the characters in that class.
    """
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, pattern in {
        _SPACE: r"\s",
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
    }.items():
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            list(map(ord, bytes(encoding.encode_ordinary(characters)).decode()))
        ] = char_class
    return char_classes
