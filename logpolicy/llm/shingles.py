"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Small letters for A-Z, and one kind of white space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_random = np.random.default_rng(20_240_229)
BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of words of each text; without ``fold``, only blanks part words."""
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined.translate(FOLD) if fold else joined, np.uint8)
    inside = np.concatenate([[False], data != 32])
    edges = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sizes = ends - starts
    word_bytes = data[inside[1:]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(word_bytes)) - np.repeat(first, sizes)
    terms = BYTES[word_bytes] * _powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64)), counts


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    words, counts = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for factor, i in zip(_powers(width + 1)[1:], range(width)):
        rolled += padded[i:i + len(words)] * factor
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(rolled[at:at + n - width + 1]))
        elif n:
            short = (words[at:at + n] * _powers(width + 1)[1:n + 1]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(n)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out
