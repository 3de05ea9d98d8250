"""Texts cut into pre-tokens and encoded through each distinct pre-token once.

Byte-pair encodings never merge across pre-tokens, so equal pre-tokens always have equal ids.
A batch is cut with numpy, each distinct pre-token is looked up in a memo that lives as long
as the Python worker, and only the rest is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex

from roadlake.llm.hashing import exact_hashes, slices

OTHER, LETTER, NUMBER, SPACE = range(4)
#: What an apostrophe takes with it as one pre-token.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Entries of a memo's younger half; the older half is dropped when the younger is full.
MEMO_ENTRIES = 100_000


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], dtype=np.uint32)
    text = points.tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        table[np.frombuffer("".join(regex.findall(pattern, text)).encode("utf-32-le"), dtype=np.uint32)] = kind
    return table


def cut(points: np.ndarray, begins: np.ndarray, classes: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens start, and which of these spans are pre-tokens.

    points: the code points of all texts in a row; begins: where each non-empty text begins.
    spaced: a blank joins the run after it, other white space stays, and numbers are runs;
    else white space is dropped and each digit stands alone.
    """
    n = len(points)
    kind = classes[points]
    start = np.ones(n + 1, dtype=bool)
    start[1:n] = kind[1:] != kind[:-1]
    start[begins] = True
    first = np.zeros(n + 1, dtype=bool)  # of a text, or the end
    first[begins] = first[n] = True
    runs = np.flatnonzero(start[:n])
    after = np.append(runs[1:], n)
    joined = np.zeros(n + 1, dtype=bool)  # runs that a blank joins from the left
    if spaced:
        last = after[(kind[runs] == SPACE) & ~first[after]] - 1
        start[last] = True
        blank = last[points[last] == 0x20]
        start[blank + 1] = False
        joined[blank + 1] = True
    else:
        start[:n] |= kind == NUMBER
    quotes = runs[(after - runs == 1) & (points[runs] == 0x27) & ~joined[runs] & ~first[after]]
    if len(quotes):
        following = np.stack([np.append(points, [0, 0, 0])[quotes + k] for k in (1, 2)])
        inside = ~first[np.minimum(quotes + 2, n)]
        taken = np.zeros(len(quotes), dtype=int)
        for c in CONTRACTIONS[::-1]:
            fits = following[0] == ord(c[0])
            if len(c) == 2:
                fits &= inside & (following[1] == ord(c[1]))
            taken[fits] = len(c)
        quotes, taken = quotes[taken > 0], taken[taken > 0]
        start[quotes + 1] = False
        start[quotes + 1 + taken] = True
    starts = np.flatnonzero(start[:n])
    return starts, np.ones(len(starts), dtype=bool) if spaced else kind[starts] != SPACE


def gather(flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` at ``begins``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]


def encode_texts(texts: list[str], encode: Callable[[list[str]], list[bytes]], memo: dict, spaced: bool,
                 whole: Callable[[np.ndarray], np.ndarray] | None = None) -> list[np.ndarray]:
    """The ids of each text.

    encode: ids of distinct pre-tokens, as little-endian 32-bit numbers. memo: an empty dict
    at first, kept between calls. whole: the ids of pre-tokens that are known by their hash, -1 for the others.
    """
    out: list[np.ndarray] = []
    if "classes" not in memo:
        memo |= {"classes": character_classes(), "young": {}, "old": {}}
    for a, b in slices(texts):
        text = "".join(texts[a:b])
        sizes = np.array([len(t) for t in texts[a:b]])
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        if not len(points):
            out += [np.empty(0, dtype="<u4")] * (b - a)
            continue
        ends = np.cumsum(sizes)
        starts, real = cut(points, (ends - sizes)[sizes > 0], memo["classes"], spaced)
        mixed = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = exact_hashes(mixed ^ (mixed >> np.uint64(31)), starts)[real]
        stops = np.append(starts[1:], len(points))[real]
        starts = starts[real]
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = whole(distinct) if whole else np.full(len(distinct), -1)
        parts: list[bytes | None] = [None] * len(distinct)
        young, old, missing = memo["young"], memo["old"], []
        for i in np.flatnonzero(known >= 0):
            parts[i] = b"1234"  # its id is filled in below
        keys = distinct.tolist()
        for i in np.flatnonzero(known < 0).tolist():
            found = young.get(keys[i])
            if found is None:
                found = old.get(keys[i])
                if found is None:
                    missing.append(i)
                    continue
                young[keys[i]] = found
            parts[i] = found
        if missing:
            words = [text[s:e] for s, e in zip(starts[at[missing]].tolist(), stops[at[missing]].tolist())]
            for i, ids in zip(missing, encode(words)):
                parts[i] = young[keys[i]] = ids
        if len(young) > MEMO_ENTRIES:
            memo["old"], memo["young"] = young, {}
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), dtype="<u4").copy()
        begins = np.cumsum(lengths) - lengths
        flat[begins[known >= 0]] = known[known >= 0]
        ids = gather(flat, begins[which], lengths[which])
        tokens = np.append(0, np.cumsum(lengths[which]))
        bounds = tokens[np.searchsorted(starts, np.append(0, ends))]
        out += [ids[s:e] for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return out
