"""Byte-level pair encoding of texts by a file of token ranks, and decoding.

A text is split into words by a pattern, and each word starts as single bytes. Again and again
the neighbours whose joined bytes have the lowest rank become one token, the leftmost first
among equals. A segment tree over the byte positions keeps the lowest rank of every stretch
of the word, so a merge costs a few updates of logarithmic depth however long the word is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewash.llm.codes import MOST_WORDS, PIECE, Growing, WordCodes

# The split pattern that belongs to the rank files.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
_WORD_END = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
_NO_PAIR = (1 << 63) - 1
_ROWS = 500  # texts worked on at once
_BYTES = 1 << 18  # bytes of words merged at once
_LONG = 64  # longer words are merged one by one: there are few of them, and each has many merges


def read_ranks(file: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also the order of merging."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text, a bounded piece of it at a time. Pieces end before white space, where no word goes on."""
    at = 0
    while at < len(text):
        end = _WORD_END.search(text, at + PIECE) if at + PIECE < len(text) else None
        to = end.start() if end else len(text)
        yield WORDS.findall(text, at, to)
        at = to


class Pairs:
    """The ranks of token pairs: what both tokens' bytes, joined, have as token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.many = max(ranks.values()) + 2
        found = {
            (left + 1) * self.many + right + 1: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.keys = np.array(sorted(found), np.int64)
        self.found = np.array([found[k] for k in self.keys.tolist()], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Rank, then place, of each pair in one number; -1 is no token and has no pair."""
        key = (left + 1) * self.many + right + 1
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.found[at] * size + place, _NO_PAIR)


def merge_words(words: list[bytes], pairs: Pairs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words of at most ``size`` bytes, a power of two: how many each has, and all of them.

    Every word has a segment tree of its own, and all words make their next merge at once.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows, places = np.arange(len(words)), np.arange(size)
    tokens = np.full((len(words), size + 1), -1)
    tokens[:, :size][places < lengths[:, None]] = pairs.single[np.frombuffer(b"".join(words), np.uint8)]
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (len(words), 1))
    before = np.tile(np.arange(-1, size), (len(words), 1))
    # A leaf stands for the token that starts at its byte and the next token.
    tree = np.full((len(words), 2 * size), _NO_PAIR)
    tree[:, size:] = pairs.leaves(tokens[:, :-1], tokens[:, 1:], places, size)
    low = size
    while low > 1:
        low //= 2
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
    while len(rows := rows[tree[rows, 1] != _NO_PAIR]):
        top = tree[rows, 1]
        start, merged = top & (size - 1), top // size
        gone = after[rows, start]
        end = after[rows, gone]
        tokens[rows, start], tokens[rows, gone] = merged, -1
        after[rows, start], before[rows, end] = end, start
        left = before[rows, start]
        right_leaf = pairs.leaves(merged, tokens[rows, end], start, size)
        left_leaf = np.where(left < 0, right_leaf, pairs.leaves(tokens[rows, left], merged, left, size))
        nodes = np.stack([gone, start, np.where(left < 0, start, left)]) + size
        tree[rows, nodes] = np.stack([np.full(len(rows), _NO_PAIR), right_leaf, left_leaf])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    return (tokens >= 0).sum(1), tokens[tokens >= 0]


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one long word."""
    n, find = len(word), ranks.get
    size = 1 << (n - 1).bit_length()
    tree = array("q", [_NO_PAIR]) * (2 * size)
    for i in range(n - 1):
        if (rank := find(word[i : i + 2])) is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
    while tree[1] != _NO_PAIR:
        start = tree[1] & (size - 1)
        gone = after[start]
        end = after[start] = after[gone]
        changes = [(gone, _NO_PAIR)]
        if end < n:
            before[end] = start
            rank = find(word[start : after[end]])
            changes.append((start, _NO_PAIR if rank is None else rank * size + start))
        else:
            changes.append((start, _NO_PAIR))
        if start:
            left = before[start]
            rank = find(word[left:end])
            changes.append((left, _NO_PAIR if rank is None else rank * size + left))
        for place, value in changes:
            node = size + place
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Token ids of texts, with the ids of recent words kept."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pairs = Pairs(ranks)
        self.clear()

    def clear(self) -> None:
        self.codes, self.pool, self.starts, self.sizes, self.letters = WordCodes(), Growing(np.int32), Growing(np.int64), Growing(np.int64), 0

    def _learn(self) -> None:
        """Work out the ids of the new words."""
        fresh = [word.encode() for word in self.codes.fresh]
        self.codes.fresh = []
        self.letters += sum(map(len, fresh))
        whole = np.fromiter((self.pairs.ranks.get(word, -1) for word in fresh), np.int32, len(fresh))
        starts, sizes = np.arange(self.pool.size, self.pool.size + len(fresh)), np.ones(len(fresh), np.int64)
        self.pool.add(whole)
        rest: dict[int, list[int]] = {}
        for place in np.flatnonzero(whole < 0).tolist():
            rest.setdefault(1 << (len(fresh[place]) - 1).bit_length(), []).append(place)
        for size, chosen in rest.items():
            step = _BYTES // size if size <= _LONG else 1
            for low in range(0, len(chosen), step):
                own = chosen[low : low + step]
                if size <= _LONG:
                    counts, ids = merge_words([fresh[place] for place in own], self.pairs, size)
                else:
                    ids = np.array(merge_word(fresh[own[0]], self.pairs.ranks))
                    counts = np.array([len(ids)])
                starts[own], sizes[own] = self.pool.size + np.cumsum(counts) - counts, counts
                self.pool.add(ids.astype(np.int32))
        self.starts.add(starts)
        self.sizes.add(sizes)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all of them."""
        counts: list[int] = []
        parts, waiting, n = [np.zeros(0, np.int32)], [], 0

        def settle() -> None:
            self._learn()
            codes = np.concatenate([own for _, own in waiting])
            starts, sizes = self.starts.rows[codes], self.sizes.rows[codes]
            ends = np.cumsum(sizes)
            parts.append(self.pool.rows[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())])
            bounds = np.append(0, ends)[np.cumsum([0, *(len(own) for _, own in waiting)])]
            for (place, _), own in zip(waiting, np.diff(bounds).tolist()):
                counts[place] += own
            waiting.clear()
            if len(self.codes) > MOST_WORDS or self.letters > 16 * MOST_WORDS:
                self.clear()

        for place, text in enumerate(texts):
            counts.append(0)
            for words in split_words(text):
                waiting.append((place, self.codes.of(words)))
                n += len(words)
                if n > PIECE:
                    settle()
                    n = 0
        if waiting:
            settle()
        return np.array(counts, np.int64), np.concatenate(parts)


_encoders: dict[str, Encoder] = {}  # of this Python worker, which runs many tasks


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids: ``id_col`` and ``ids``, an array of integers.

    The whole text is encoded, without special tokens. A null or empty text has no ids. Rows that
    repeat are encoded as often as they come, null ids stay null, and other columns are ignored.
    ``ranks_file`` is read on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_file not in _encoders:
            _encoders[ranks_file] = Encoder(read_ranks(ranks_file))
        encoder = _encoders[ranks_file]
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(low, _ROWS)
                counts, ids = encoder.encode(text.as_py() or "" for text in rows.column(1))
                bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))], ["doc", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(run, f"doc {kind}, ids array<int>")
    return found.select(F.col("doc").alias(id_col), "ids")


def decode(rows: DataFrame, ranks_file: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the ids stand for; cast it to string to read it as UTF-8 text.

    No ids or null give no bytes. All rows and columns stay, but for an earlier column named ``out``.
    """
    kept = rows.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array([token for token, _ in sorted(read_ranks(ranks_file).items(), key=lambda pair: pair[1])], object)
        for whole in batches:
            for low in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(low, _ROWS)
                texts = [b"" if ids.values is None else b"".join(tokens[ids.values.to_numpy()]) for ids in batch.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, out])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(out, BinaryType())]))
