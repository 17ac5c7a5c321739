"""Brute-force reference implementations of the exact operators, over texts keyed by document id."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, pairwise
from operator import mul
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Row

from porchlight.llm.bpe_vocabulary import SPLIT_PATTERN
from porchlight.llm.queries import get_tokenizer_path

Texts = dict[int, str | None]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(items: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*(items[offset:] for offset in range(n))))


def remove_repeated_ngrams(texts: Texts, n: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(tokens, n)):
            if ngram in seen:
                removed.update(range(start, start + n))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
    return deduplicated


def jaccard_components(
    texts: Texts, shingle_size: int, min_similarity: str
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component id and number of links."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower_ascii(text))
        shingles[doc_id] = set(
            map(" ".join, ngrams(tokens, min(shingle_size, len(tokens))))
        )
    neighbours = defaultdict(list)
    threshold = Fraction(min_similarity)
    for left, right in combinations(shingles, 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and n_shared >= threshold * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            neighbours[left].append(right)
            neighbours[right].append(left)
    component = {}
    for root in sorted(shingles):
        queue = [root]
        for doc_id in queue:
            if doc_id not in component:
                component[doc_id] = root
                queue += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    }


def rule_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 8))
    repeats = len(
        {
            pos + k
            for pos, ngram in enumerate(ngrams(tokens, 8))
            if counts[ngram] > 1
            for k in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * repeats > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def remove_common_lines(texts: Texts) -> dict[int, list[str]]:
    def key(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    ids_by_line = defaultdict(set)
    for doc_id, lines in docs.items():
        for line in lines:
            ids_by_line[key(line)].add(doc_id)
    keep_ids = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: [line for line in lines if keep_ids.get(key(line), doc_id) == doc_id]
        for doc_id, lines in docs.items()
    }


def unigram_scores(
    texts: Texts, train_ids: Iterable[int]
) -> dict[int, tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary count, training token count, add-one log probability) per document."""
    tokens_by_doc = {
        doc_id: [*words(lower_ascii(text)), ""] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_doc[doc_id])
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def rank_file(name: str = "byte_bpe_50k") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


@cache
def tokenizer(name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _passes_rule(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _passes_rule(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def overlaps(texts: Texts, items: Texts) -> list[tuple[int, ...]]:
    """Return overlap spans as (doc id, item id, start, end, substitutions, item count) for space-delimited scripts."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    items_by_window = defaultdict(set)
    word_index = defaultdict(list)
    results = []
    for item_id, text in items.items():
        for window in ngrams(tokenize(text), min(len(tokenize(text)), 13)):
            items_by_window[window].add(item_id)
    # A match preserves at least one of any three positions. Indexing the longest words gives the fewest candidates.
    for window in items_by_window:
        for offset, word in sorted(enumerate(window), key=lambda entry: -len(entry[1]))[
            :3
        ]:
            word_index[word].append((offset, window))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        spans = []
        for start, window in sorted(
            {
                (i - offset, w)
                for i, word in enumerate(tokens)
                for offset, w in word_index[word]
            }
        ):
            end, n_subs = start + len(window), sum(
                map(str.__ne__, tokens[start:], window)
            )
            if start >= 0 and end <= len(tokens) and n_subs <= 2 * (len(window) == 13):
                match = (
                    -len(window),
                    n_subs,
                    len(items_by_window[window]),
                    min(items_by_window[window]),
                )
                if spans and start <= spans[-1][1]:
                    start, prev_end, prev_match = spans.pop()
                    end, match = max(end, prev_end), min(match, prev_match)
                spans.append((start, end, match))
        results += [
            (doc_id, item_id, start, end, n_subs, count)
            for start, end, (_, n_subs, count, item_id) in spans
        ]
    return sorted(results)


def hard_negatives(
    rows: Iterable[tuple[int, int, list[float]]], every: int
) -> list[tuple[int, ...]]:
    """Mine sorted anchor-positive-negative triples from (id, label, vector) rows."""
    rows, triples = [
        (key, label, [math.floor(256 * x) for x in vector])
        for key, label, vector in rows
    ], []
    for anchor, anchor_label, anchor_vector in (
        row for row in rows if row[0] % every == 0
    ):
        scored = [
            (sum(map(mul, anchor_vector, vector)), key, label)
            for key, label, vector in rows
            if key != anchor
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for pos_score, positive, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][:5]:
            negatives = [
                entry
                for entry in scored
                if entry[2] != anchor_label
                and 80 * pos_score <= 100 * entry[0] <= 100 * pos_score
            ]
            triples += [
                (anchor, positive, rank, key, pos_score, score)
                for rank, (score, key, _) in enumerate(negatives[:5], 1)
            ]
    return sorted(triples)


def alignments(texts: Texts) -> dict[int, tuple[list, int, int]]:
    """Return each document's aligned groups (pairs of token id lists), number of best links and sum of link counts."""
    groups = {
        doc_id: _token_groups(text) if text else [] for doc_id, text in texts.items()
    }
    links_by_doc = {
        doc_id: [(a[-1], b[-1]) for a, b in doc_groups]
        for doc_id, doc_groups in groups.items()
    }
    counts = Counter(link for links in links_by_doc.values() for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return {
        doc_id: (
            groups[doc_id],
            sum(counts[a, b] == max_counts[b] for a, b in links),
            sum(counts[link] for link in links),
        )
        for doc_id, links in links_by_doc.items()
    }


def _token_groups(text: str) -> list[tuple[list[int], list[int]]]:
    def piece_bytes(piece_id: int) -> bytes:
        piece = _piece_model().id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if _piece_model().is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    a_ids = (
        _json_tokenizer("byte_bpe_50k.json", True)
        .encode(f" {text}", add_special_tokens=False)
        .ids
    )
    b_ids = _piece_model().encode(text)
    token_bytes = tokenizer().decode_tokens_bytes(a_ids), list(map(piece_bytes, b_ids))
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    )
    common = sorted(a_index.keys() & b_index)
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in pairwise(common)
    ]


def packed_ids(text: str | None) -> list[int]:
    return [
        *_json_tokenizer("word_bpe_49k.json", False)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def sequence_lengths(pieces: Iterable[Row]) -> list[int]:
    """Return the token count of each sequence, asserting that sequence ids and piece offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


@cache
def _json_tokenizer(name: str, plain_specials: bool) -> tokenizers.Tokenizer:
    hf_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = plain_specials
    return hf_tokenizer


@cache
def _piece_model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
