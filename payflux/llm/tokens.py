"""Vectorised hashing of the words of a text.

A text's UTF-8 bytes are cut into words by a table of word bytes. Each word
is hashed as a polynomial over its bytes (taken from prefix sums modulo 2^64)
and then mixed, so no Python code runs per word. Long texts are worked off in
blocks that end between words.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BLOCK = 1 << 20

#: Words are runs of anything but ASCII white space and control characters.
NOT_SPACE = np.arange(256) > 0x20
#: Words are runs of ASCII letters and digits, and all characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Words are runs of ASCII letters and all characters beyond ASCII.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _hash_block(data: np.ndarray, inside: np.ndarray, most_bytes: int | None) -> np.ndarray:
    starts, ends = word_spans(inside)
    if most_bytes:
        ends = np.minimum(ends, starts + most_bytes)
    return span_hashes(data, starts, ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of ``data`` (bytes), wherever they stand."""
    up, down = (_UP, _DOWN) if len(data) <= BLOCK else \
        (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | bytes | None, word_bytes: np.ndarray = NOT_SPACE,
                most_bytes: int | None = None) -> np.ndarray:
    """64-bit hashes of the words of ``text`` (or its UTF-8 bytes) in order; none for a null text.

    With ``most_bytes``, only so many bytes from the start of each word count.
    """
    raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    inside = word_bytes[data]
    parts, start = [], 0
    while start < len(data):
        stop = min(start + BLOCK, len(data))
        if stop < len(data) and inside[stop - 1] and inside[stop]:
            gaps = np.flatnonzero(~inside[start:stop])
            if len(gaps):
                stop = start + int(gaps[-1]) + 1
            else:  # one word longer than a block
                while stop < len(data) and inside[stop]:
                    stop += 1
        parts.append(_hash_block(data[start:stop], inside[start:stop], most_bytes))
        start = stop
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of the lower-cased text.

    A text with fewer than ``n`` words is one n-gram; one without words has none.
    """
    words = word_hashes((text or "").lower())
    n = min(n, len(words))
    if n == 0:
        return words
    count = len(words) - n + 1
    grams = words[:count].copy()
    for i in range(1, n):
        grams = grams * np.uint64(0x2545F4914F6CDD1D) + words[i:i + count]
    return np.unique(mixed(grams + np.uint64(n)))


def run_hashes(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash per run of ``words`` (hashes) from a start up to its stop, wherever it stands."""
    up, down = (_UP, _DOWN) if len(words) <= BLOCK else \
        (_powers(_BASE, len(words)), _powers(_INVERSE, len(words)))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
