"""Vectorised features of texts: word hashes, hashed n-grams and character statistics.

All work is on whole byte arrays with NumPy.  A word's hash comes from prefix
sums of a polynomial in its bytes, so no Python string is made per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from vultus.llm.text_batches import cut_at_space

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Lower-cased letters and digits keep their code, bytes of other alphabets too; the rest parts words.
WORD_BYTE = np.zeros(256, dtype=np.uint8)
for _code in (*range(48, 58), *range(97, 123), *range(128, 256)):
    WORD_BYTE[_code] = _code
WORD_BYTE[65:91] = np.arange(97, 123)

# Kinds of bytes that the character statistics count.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\x0b\x0c\r",
    "line": b"\n",
    "stop": b".?",
    "comma": b",;:",
    "bang": b"!",
    "symbol": b"#*$%&<>@=+~^\\/_",
    "bar": b"|",
}
STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", *KINDS)


@cache
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64; longer blocks than usual hold one unbroken word."""
    return _power_table(base, max(2 * BLOCK, 1 << count.bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high bits can be used as a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _block_words(data: bytes, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and stem hash of every word of a block that ends with a separator."""
    codes = WORD_BYTE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff((codes != 0).view(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(BASE, len(codes)), out=sums[1:])
    scale = _powers(INVERSE, len(codes))[start]
    return start, mixed((sums[end] - sums[start]) * scale), mixed((sums[np.minimum(end, start + stem)] - sums[start]) * scale + np.uint64(1))


def word_hashes(texts: list[bytes], stem: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the lower-cased words of ``texts``, in order: the text each belongs to, its hash, and the hash of its first bytes."""
    owners, hashes, stems = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    parts = [(i, part) for i, text in enumerate(texts) for part in cut_at_space(text, BLOCK // 2)]
    at = 0
    while at < len(parts):
        stop, size = at, 0
        while stop < len(parts) and (stop == at or size + len(parts[stop][1]) < BLOCK):
            size += len(parts[stop][1]) + 1
            stop += 1
        start, found, short = _block_words(b" ".join(p for _, p in parts[at:stop]) + b" ", stem)
        first = np.cumsum([0] + [len(p) + 1 for _, p in parts[at : stop - 1]])
        owners.append(np.array([i for i, _ in parts[at:stop]])[np.searchsorted(first, start, side="right") - 1])
        hashes.append(found)
        stems.append(short)
        at = stop
    return np.concatenate(owners), np.concatenate(hashes), np.concatenate(stems)


def hashed_grams(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, word stem, word pair and pair with one word between (skip-gram).

    The stem, a word's first four bytes, lets inflected forms share a weight.
    """
    owner, words, stems = word_hashes(texts)
    found, owners = [words, stems], [owner, owner]
    for gap, factor in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        inside = np.flatnonzero(owner[gap:] == owner[:-gap])
        found.append(mixed(words[inside] * np.uint64(factor) + words[inside + gap]))
        owners.append(owner[inside])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; the kinds of bytes are shares of all bytes."""
    owner, words, _ = word_hashes(texts)
    n_words = np.bincount(owner, minlength=len(texts))
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[: len(words)])
    top = np.zeros(len(texts))
    np.maximum.at(top, owner[first], np.diff(np.append(first, len(words))))
    distinct = np.bincount(owner[first], minlength=len(texts))
    counts = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(-1, 256)
    kinds = np.stack([counts[:, list(k)].sum(1) for k in KINDS.values()], axis=1)
    size, per = counts.sum(1), np.maximum(n_words, 1)
    in_words = counts[:, WORD_BYTE != 0].sum(1)
    return np.column_stack([np.log1p(n_words), in_words / per, distinct / per, top / per, kinds / np.maximum(size, 1)[:, None]])
