"""All pieces of a vocabulary in many words at once, found by rolling hashes of their characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewash.llm.words import BASE, mix

LETTER = 1  # stands for a character without a piece
CELLS = 1_000_000  # places and sizes looked at together
_FILTER = np.uint64(64 - 20)  # a first look at 20 bits spares most searches


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the characters, ``[place, word]``, whether a word reaches that place, and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    inside = np.arange(int(lengths.max(initial=1)))[:, None] < lengths
    codes = np.zeros(inside.shape, np.uint64)
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes.T[inside.T] = mix(text.astype(np.uint64) + np.uint64(1))
    return codes, inside, lengths


class Lattice:
    """Finds pieces by their place in ``vocabulary``, whose pieces differ from one another."""

    def __init__(self, vocabulary: list[str]) -> None:
        self.longest = max(map(len, vocabulary), default=1)
        codes, inside, _ = _characters(vocabulary)
        keys = np.zeros(len(vocabulary), np.uint64)
        for code, there in zip(codes, inside):
            keys = np.where(there, keys * np.uint64(BASE) + code, keys)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> _FILTER] = True

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``pieces[word, end, size]`` and the words' lengths: a piece's number plus 2, ``LETTER``, or 0 for none."""
        codes, inside, lengths = _characters(words)
        pieces = np.zeros((len(codes) + 1, self.longest + 1, len(words)), np.int32)
        hashes = np.zeros_like(codes)
        for size in range(1, min(self.longest, len(codes)) + 1):
            hashes = hashes[: len(codes) - size + 1] * np.uint64(BASE) + codes[size - 1 :]
            start, word = np.nonzero(self.maybe[hashes >> _FILTER] & inside[size - 1 :])
            found = hashes[start, word]
            at = np.searchsorted(self.keys, found)
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == found if len(self.keys) else np.zeros(len(at), bool)
            pieces[start[hit] + size, size, word[hit]] = self.order[at[hit]] + 2
        single = pieces[1:, 1]
        single[inside & (single == 0)] = LETTER
        return pieces.transpose(2, 0, 1), lengths

    def blocks(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places in ``words`` with what ``of`` gives for these, words of similar length together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order, low = np.argsort(-lengths, kind="stable"), 0
        while low < len(words):
            places = order[low : low + max(1, CELLS // ((int(lengths[order[low]]) + 1) * (self.longest + 1)))]
            yield places, *self.of([words[k] for k in places.tolist()])
            low += len(places)
