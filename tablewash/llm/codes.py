"""Numbering of words with a bounded memory of what was worked out for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

MOST_WORDS = 800_000  # remembered at once; beyond it the memory starts afresh
PIECE = 1 << 20  # characters or bytes of one text split into words at once


class WordCodes(dict):
    """Gives each new word the next number and lists the new words in ``fresh``."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word):
        code = self[word] = len(self)
        self.fresh.append(word)
        return code

    def of(self, words: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class Growing:
    """Rows appended now and then, read often: ``rows`` is a view, not a copy."""

    def __init__(self, kind: type, *width: int) -> None:
        self._store, self.size = np.zeros((1024, *width), kind), 0

    def add(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self._store):
            grown = np.zeros((2 * (self.size + len(more)), *self._store.shape[1:]), self._store.dtype)
            grown[: self.size] = self.rows
            self._store = grown
        self._store[self.size : self.size + len(more)] = more
        self.size += len(more)

    @property
    def rows(self) -> np.ndarray:
        return self._store[: self.size]


def word_lists(text: bytes, split: Callable[[bytes], list[bytes]] = bytes.split) -> Iterator[list[bytes]]:
    """The words of a text between ASCII white space, a bounded piece of the text at a time."""
    at = 0
    while at < len(text):
        to = at + PIECE
        if to < len(text):
            while to < len(text) and text[to] not in b" \t\n\r\x0b\x0c":
                to += 1
        yield split(text[at:to])
        at = to
