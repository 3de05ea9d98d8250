"""Letters and words of many texts as numpy arrays, for the classifiers."""

from __future__ import annotations

import numpy as np

from roadlake.llm.hashing import span_hashes
from roadlake.llm.pretokens import LETTER, character_classes


def letter_values(texts: list[str], state: dict) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts in lower case as 64-bit values, and where each text begins, with the end.

    Anything that is no letter is 0; a 0 stands before the first text and after each one.
    state: a dict that keeps the table of letters between calls.
    """
    if "letter" not in state:
        state["letter"] = character_classes() == LETTER
    parts = [t.lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    values ^= values >> np.uint64(31)
    values[~state["letter"][points]] = 0
    return values, np.cumsum([1, *(len(p) + 1 for p in parts)])


def words_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of each run of letters."""
    inside = values != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    return starts, stops - starts, span_hashes(values, starts)
