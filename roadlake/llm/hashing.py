"""Words of many texts as 64-bit hashes, computed with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(texts: list[str], most_chars: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most_chars`` characters; a longer text gets a range of its own."""
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most_chars:
            yield begin, i
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield begin, len(texts)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    p = np.full(max(n, 1), _BASE_INVERSE if inverse else _BASE, dtype=np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values of each span; span i runs to the next start, and zeros at its end don't count."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.add.reduceat(values * powers(len(values)), starts)
    return scramble(sums * powers(int(starts[-1]) + 1, inverse=True)[starts])


def exact_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """As ``span_hashes``, for spans that are told apart by their hashes alone.

    Each value is scrambled with its place in the span before it is added. Powers of a base can cancel
    out modulo 2**64 in long spans of a regular pattern, which gives different ones equal hashes.
    """
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    values = values[starts[0]:]
    ends = np.append(starts[1:], starts[0] + len(values))
    places = (np.arange(starts[0], ends[-1]) - np.repeat(starts, ends - starts)).astype(np.uint64)
    return scramble(np.add.reduceat(scramble(values + places * np.uint64(_BASE)) * (values != 0), starts - starts[0]))


def byte_table(separators: bytes) -> np.ndarray:
    """Hash values by byte: 0 for separators, one value for both cases of A-Z."""
    table = _MIX.copy()
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


#: The ASCII white space that separates words.
BLANKS = b" \t\n\x0b\x0c\r"


def word_hashes(texts: list[str], separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the first word of each text with the total at the end.

    Words are runs of bytes that are no separators, in UTF-8, with A-Z lower-cased. A line
    break must be among the separators, as it keeps the texts apart here.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", dtype=np.uint8)
    values = byte_table(separators)[data]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return exact_hashes(values, starts), np.searchsorted(starts, begins)
