"""Word boundaries and 64-bit hashes of words and word n-grams, on whole Arrow batches.

Words are runs of bytes other than ASCII white space (space and 0x09-0x0D) in the UTF-8
text; other Unicode spaces belong to words. All work is vectorised over the text buffer of
a batch, in pieces of about ``PIECE`` bytes, so memory does not follow the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once; a single longer word is still hashed whole
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; each seed gives another one."""
    h = h ^ np.uint64(seed * BASE % (1 << 64))
    h = (h ^ (h >> np.uint64(33))) * _MIX_1
    h = (h ^ (h >> np.uint64(33))) * _MIX_2
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)))


_UP, _DOWN = powers(BASE, PIECE), powers(pow(BASE, -1, 1 << 64), PIECE)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in order: the n + 1 offsets of the texts in them, their hashes,
    and their first and last-plus-one bytes in the buffer. ``lower`` folds A-Z first."""
    data, offsets = text_buffer(texts)
    edges, inner = offsets[:-1], np.unique(offsets[1:-1])
    all_hashes, all_starts, all_ends, at = [], [], [], 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        if to < len(data):  # cut where a word ends
            space = np.flatnonzero(_IS_SPACE[data[at:to]])
            cut = inner[np.searchsorted(inner, to, "right") - 1] if len(inner) else 0
            to = max(at + space[-1] + 1 if len(space) else 0, cut)
            if to <= at:  # a word longer than a piece
                rest = np.flatnonzero(_IS_SPACE[data[at + PIECE :]])
                nxt = inner[np.searchsorted(inner, at, "right") :][:1]
                to = min([len(data), *(at + PIECE + rest[:1]), *nxt])
        part = data[at:to]
        word = ~_IS_SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        breaks = inner[np.searchsorted(inner, at) : np.searchsorted(inner, to)] - at
        first[breaks] = word[breaks]
        starts = np.flatnonzero(first)
        last = word.copy()
        last[:-1] &= ~word[1:]
        ends_at = breaks[breaks > 0] - 1
        last[ends_at] = word[ends_at]
        ends = np.flatnonzero(last) + 1
        long = len(part) > PIECE
        up = powers(BASE, len(part)) if long else _UP
        down = powers(pow(BASE, -1, 1 << 64), len(part)) if long else _DOWN
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[_ASCII_LOWER[part] if lower else part] * up[: len(part)], out=sums[1:])
        all_hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        all_starts.append(starts + at)
        all_ends.append(ends + at)
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)  # noqa
    starts = join(all_starts, np.int64)
    return np.append(np.searchsorted(starts, edges), len(starts)), join(all_hashes, np.uint64), starts, join(all_ends, np.int64)


def hash_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n consecutive words, by first word; those that cross texts are for the caller to skip."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[k : k + len(out)]
    return mix(out)
