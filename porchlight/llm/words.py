"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from porchlight.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    mix,
    parent_indices,
    concat_ranges,
    true_runs,
)

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64

_NO_WORD, _PART_OF_WORD, _WORD_ALONE = range(3)
# Half-open code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3005, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x323B0),
)


@dataclass(frozen=True)
class Words:
    """UTF-8 texts concatenated in `data` and delimited by `text_offsets`, with the byte range of every word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
        """Split texts on ASCII whitespace. `lower` lowercases A to Z only."""
        data, offsets = flat_bytes(texts)
        if lower:
            data = data + is_uppercase(data) * np.uint8(32)
        return cls(data, offsets, *true_runs((data != 32) & (data - 9 >= 5), offsets))

    @classmethod
    def normalized(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Lowercase texts in any script and split them on whitespace and punctuation."""
        lowercased = [
            (text or b"").decode(errors="replace").lower().encode()
            for text in texts.to_pylist()
        ]
        data, offsets = flat_bytes(pa.array(lowercased, pa.large_binary()))
        is_word_byte = is_letter(data) | is_digit(data)
        # Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+207F) are separators too.
        latin_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero(data == 0xE2)
        punct_idx = punct_idx[data[punct_idx + 1] <= 0x81]
        is_word_byte[
            np.concatenate(
                [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        return cls(data, offsets, *true_runs(is_word_byte, offsets))

    @classmethod
    def segmented(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Tokenize into lowercase runs of letters, marks and digits, or single characters in unspaced scripts."""
        lowercased = [
            (text or b"").decode(errors="replace").lower().encode()
            for text in texts.to_pylist()
        ]
        data, offsets = flat_bytes(pa.array(lowercased, pa.large_binary()))
        starts, sizes, code_points = decode_multibyte_chars(data)
        char_classes = _classify_code_points()[code_points]
        is_word_byte = is_letter(data) | is_digit(data)
        is_standalone = char_classes == _WORD_ALONE
        is_word_byte[
            concat_ranges(
                starts[char_classes == _NO_WORD], sizes[char_classes == _NO_WORD]
            )
        ] = False
        return cls(
            data,
            offsets,
            *true_runs(
                is_word_byte,
                np.concatenate(
                    [offsets, starts[is_standalone], (starts + sizes)[is_standalone]]
                ),
            ),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the words that can start a window of `width` words without crossing a text boundary."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, self.counts - window_counts]
        ).ravel()
        return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - ord("A") < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - ord("0") < 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and all non-ASCII bytes."""
    return ((data | 32) - ord("a") < 26) | (data >= 128)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data >> 6 == 2


def decode_multibyte_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, byte length and code point of every non-ASCII character."""
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    code_points = data[starts] & (0x7F >> sizes)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < sizes,
            code_points << 6 | data.take(starts + offset, mode="clip") & 0x3F,
            code_points,
        )
    return starts, sizes, code_points


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    hashes = mix(
        leading_bytes(data, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    is_long = lengths[pending] > _LONG_SPAN
    for span in pending[is_long].tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    pending, offset = pending[~is_long], 8
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = mix(
            hashes[pending] ^ leading_bytes(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table of tokenizer classes by code point. There are no letters past the last unspaced script."""
    char_classes, end = np.zeros(sys.maxunicode + 1, np.uint8), _UNSPACED_SCRIPTS[-1][1]
    char_classes[:end] = [
        _PART_OF_WORD * (unicodedata.category(chr(code_point))[0] in "LMN")
        for code_point in range(end)
    ]
    for start, end in _UNSPACED_SCRIPTS:
        char_classes[start:end] *= _WORD_ALONE
    return char_classes
