"""The best ways to cut a text into the pieces of a SentencePiece vocabulary, and back.

A text's lattice holds every piece at every place. A forward Viterbi pass gives the best
score up to each place; as exact estimates these lead a backward A-star search straight to
the best segmentation, then the second best and so on. Pieces never reach from one word into
the next, so each word is searched once and the words' results are put together.

``fit_scores`` gives every piece the log of its probability in a corpus, by expectation
maximisation over all of the corpus's words. A vocabulary made by merging pairs needs that:
its own scores are only the order of the merges.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.codes import PIECE, Growing, WordCodes
from tablewash.llm.language_id import RARE, expected_pieces
from tablewash.llm.lattice import LETTER, Lattice
from tablewash.workspace import shared_root

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
MOST_WORDS = 300_000  # whose segmentations are remembered at once
MOST_IDS = 20 * MOST_WORDS  # of remembered segmentations
LONGEST_UNIT = 200  # characters; longer ones are searched one by one, to bound memory
FIT_PART = 60  # characters of a word that the fit looks at together
EXACT = 1 << 20  # scores are multiples of its inverse, so that their sums have no rounding errors


class Pieces:
    """The pieces of a model with their scores (by id; default: the model's own); characters without a piece become bytes."""

    def __init__(self, model_file: str, scores: np.ndarray | None = None) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        own = np.array([self.model.get_score(i) for i in ids]) if scores is None else scores
        self.scores = (np.round(own * EXACT) / EXACT).tolist()
        self.numbers = {self.model.id_to_piece(i): i for i in ids if not special(i) and not self.model.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.numbers):
            raise ValueError("a piece reaches over the start of a word or line, so words can't be cut one by one")
        self.longest = max(map(len, self.numbers))
        self.byte_score = min((s for s in self.scores if s > -1e6), default=0.0) - 10  # below any ordinary piece
        texts = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else b"" if special(i) else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.text, self.text_sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes

    def ending(self, unit: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Start, ids and score of every piece of a unit that ends at a place."""
        here = [(end - size, (i,), self.scores[i]) for size in range(1, min(end, self.longest) + 1) if (i := self.numbers.get(unit[end - size : end])) is not None]
        if not here or here[0][0] != end - 1:
            ids = tuple(self.bytes[b] for b in unit[end - 1].encode())
            here.append((end - 1, ids, self.byte_score * len(ids)))
        return here

    def best(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a unit, or all, as (score, ids); equal scores in a fixed order.

        Each way on the queue stands for other segmentations than the rest, so no more of them
        are kept than are still asked for. Memory and time grow with the length only.
        """
        ahead = [0.0]
        for end in range(1, len(unit) + 1):
            ahead.append(max(ahead[start] + score for start, _, score in self.ending(unit, end)))
        queue, found, made = [(-ahead[-1], len(unit), 0, 0.0, ())], [], 0
        while queue and len(found) < n:
            _, at, _, behind, way = queue.pop(0)
            if at == 0:
                ids: list[int] = []
                while way:
                    more, way = way
                    ids += more
                found.append((behind, tuple(ids)))
                continue
            for start, more, score in self.ending(unit, at):
                made += 1
                queue.append((-(ahead[start] + score + behind), start, made, score + behind, (more, way)))
            queue = heapq.nsmallest(n - len(found), queue)
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the space that encoding puts first is taken off."""
        sizes = self.text_sizes[ids]
        places = np.repeat(self.text_starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        text = self.text[places].tobytes().decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def units_of(text: str) -> Iterator[list[str]]:
    """A text's words with the spaces before them, a bounded piece of it at a time."""
    text = SPACE + text.replace(" ", SPACE) if text else ""
    at = 0
    while at < len(text):
        to = min(at + PIECE, len(text))
        while to < len(text) and (text[to] != SPACE or text[to - 1] == SPACE):
            to += 1
        yield UNITS.findall(text[at:to])
        at = to


class Segmenter:
    """Segmentations of texts, with those of recent words kept.

    Every new word gets its best path and how much its second best loses, many words at once.
    The search for the next best ones runs only for the words of a text that lose least.
    """

    def __init__(self, pieces: Pieces, n: int) -> None:
        self.pieces, self.n = pieces, n
        self.numbers = np.fromiter(pieces.numbers.values(), np.int32)
        self.lattice = Lattice(list(pieces.numbers))
        self.piece_scores = np.concatenate([[-np.inf, -np.inf], np.array(pieces.scores)[self.numbers]])
        self.clear()

    def clear(self) -> None:
        self.codes, self.units, self.others, self.ids = WordCodes(), [], {}, Growing(np.int32)
        self.starts, self.sizes, self.scores, self.losses = Growing(np.int64), Growing(np.int64), Growing(np.float64), Growing(np.float64)

    def learn(self) -> None:
        units, self.codes.fresh = self.codes.fresh, []
        starts, sizes, scores, losses = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), np.zeros(len(units)), np.zeros(len(units))

        def search(place: int) -> None:
            best = self.pieces.best(units[place], 2)
            starts[place], sizes[place], scores[place] = self.ids.size, len(best[0][1]), best[0][0]
            losses[place] = best[0][0] - best[1][0] if len(best) > 1 else np.inf
            self.ids.add(np.array(best[0][1], np.int32))

        long = np.fromiter(map(len, units), np.int64, len(units)) > LONGEST_UNIT
        for place in np.flatnonzero(long).tolist():
            search(place)
        short = np.flatnonzero(~long)
        for places, found, lengths in self.lattice.blocks([units[k] for k in short.tolist()]):
            places = short[places]
            plain = ~(found[:, :, 1] == LETTER).any(1)
            for place in places[~plain].tolist():  # characters without a piece are rare
                search(place)
            places = places[plain]
            scores[places], losses[places], steps, path = best_paths(found[plain], lengths[plain], self.piece_scores)
            starts[places], sizes[places] = self.ids.size + np.cumsum(steps) - steps, steps
            self.ids.add(self.numbers[path - 2])
        self.units += units
        for known, new in ((self.starts, starts), (self.sizes, sizes), (self.scores, scores), (self.losses, losses)):
            known.add(new)

    def next_best(self, code: int) -> list[tuple[float, tuple[int, ...]]]:
        """What a word loses by each of its best segmentations but the first, and their ids."""
        if code not in self.others:
            start, top = self.starts.rows[code], float(self.scores.rows[code])
            first = tuple(self.ids.rows[start : start + self.sizes.rows[code]].tolist())
            self.others[code] = [(top - score, ids) for score, ids in self.pieces.best(self.units[code], self.n) if ids != first][: self.n - 1]
        return self.others[code]

    def segment(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """The best segmentations of each text, best first, as (score, ids)."""
        if len(self.codes) > MOST_WORDS or self.ids.size > MOST_IDS:
            self.clear()
        coded = [np.concatenate([self.codes.of([]), *map(self.codes.of, units_of(text))]) for text in texts]
        self.learn()
        return [self.put_together(codes) for codes in coded]

    def put_together(self, codes: np.ndarray) -> list[tuple[float, np.ndarray]]:
        sizes = self.sizes.rows[codes]
        shift = np.cumsum(sizes) - sizes
        ids = self.ids.rows[np.repeat(self.starts.rows[codes] - shift, sizes) + np.arange(sizes.sum())]
        losses, more = self.losses.rows[codes], self.n - 1  # only the words that lose least can be among the best
        least = np.sort(np.argpartition(losses, more)[:more]) if len(losses) > more else np.arange(len(losses))
        choices: list[tuple[float, tuple]] = [(0.0, ())]  # (loss, changes), a change being (place of the word's ids, their number, the ids instead)
        for k in least[np.isfinite(losses[least])].tolist():
            own = [(before + loss, (*done, (int(shift[k]), int(sizes[k]), instead))) for before, done in choices for loss, instead in self.next_best(int(codes[k]))]
            choices = heapq.nsmallest(self.n, [*choices, *own], key=lambda c: c[0])
        total, out = float(self.scores.rows[codes].sum()), []
        for loss, changes in choices:
            parts, at = [], 0
            for place, size, instead in changes:
                parts += [ids[at:place], np.array(instead, np.int32)]
                at = place + size
            out.append((total - loss, np.concatenate([*parts, ids[at:]])))
        return out


def best_paths(found: np.ndarray, lengths: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best way through each word of a lattice: scores, losses of the second best, numbers of pieces, and all pieces in turn.

    The second best way leaves the best one somewhere, so it is the best of those that hold a piece off it.
    """
    words, ends, longest = len(lengths), found.shape[1], found.shape[2] - 1
    rows = np.arange(words)
    ahead, behind, last = np.full((ends, words), -np.inf), np.full((ends, words), -np.inf), np.zeros((ends, words), np.int64)
    ahead[0], behind[lengths, rows] = 0, 0
    arcs = [(end, size) for end in range(1, ends) for size in range(1, min(end, longest) + 1)]
    there = {}
    for end, size in arcs:
        own = np.flatnonzero(found[:, end, size])
        if len(own):
            there[end, size] = own, scores[found[own, end, size]]
            total = ahead[end - size, own] + there[end, size][1]
            better = total > ahead[end, own]
            ahead[end, own[better]], last[end, own[better]] = total[better], size
    path, at, on = np.zeros((words, ends), np.int32), lengths.copy(), np.zeros((ends, words), np.int64)
    for k in range(ends - 1, 0, -1):
        size = last[at, rows]
        on[at, rows] = size
        path[:, k] = found[rows, at, size]
        at -= size
    second = np.full(words, -np.inf)
    for end, size in reversed(arcs):
        if (end, size) in there:
            own, score = there[end, size]
            after = behind[end, own] + score
            behind[end - size, own] = np.maximum(behind[end - size, own], after)
            second[own] = np.maximum(second[own], np.where(on[end, own] == size, -np.inf, ahead[end - size, own] + after))
    best = ahead[lengths, rows]
    return best, best - second, (path > 0).sum(1), path[path > 0]


def fit_scores(docs: DataFrame, model_file: str, rounds: int = 3, text_col: str = "text") -> np.ndarray:
    """The log probability of every piece of a model, by id, in all the texts of ``docs``.

    The words are counted once; every round then shares each word out over all its
    segmentations. Only a number for each piece reaches the driver. Pieces that no text has
    get a small share; null and empty texts add nothing.
    """
    spark, pieces = docs.sparkSession, Pieces(model_file)
    shared_root(spark)
    numbers = np.fromiter(pieces.numbers.values(), np.int64)
    vocabulary = list(pieces.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                for units in units_of(text.as_py() or ""):
                    found.update(units)
                if len(found) > MOST_WORDS:
                    yield give()
                    found.clear()
        yield give()

    def share(frames: Iterator[pd.DataFrame], chances: np.ndarray) -> Iterator[pd.DataFrame]:
        lattice, total = Lattice(vocabulary), np.zeros(len(vocabulary))
        for frame in frames:
            parts = [(word[k : k + FIT_PART], n) for word, n in zip(frame.word, frame.n) for k in range(0, len(word), FIT_PART)]
            total += expected_pieces([part for part, _ in parts], np.array([n for _, n in parts], float), lattice, chances)
        yield pd.DataFrame({"piece": np.flatnonzero(total), "n": total[total > 0]})

    words = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    chances = np.full(len(vocabulary), 1 / len(vocabulary))
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(chances)
        shared = words.mapInPandas(lambda frames: share(frames, sent.value), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(vocabulary), 0.01)
        expected[shared.piece] += shared.n
        chances = expected / expected.sum()
    scores = np.full(len(pieces.scores), np.log(RARE))
    scores[numbers] = np.log(chances)
    return scores


def best_segmentations(docs: DataFrame, model_file: str, n: int = 3, id_col: str = "doc_id", text_col: str = "text", scores: np.ndarray | None = None) -> DataFrame:
    """The ``n`` best segmentations of every whole text by ``scores`` of the pieces (default: the model's own).

    Returns ``id_col``, ``rank`` (from 1), ``score`` (the sum over the pieces), ``ids`` (binary,
    32-bit little-endian) and ``exact``: the ids decode to the very text. A text with fewer
    segmentations has fewer rows; a null or empty one has a single one without ids. Rows are
    taken one by one, so ids may repeat or be null; other columns are ignored.
    """

    sent = docs.sparkSession.sparkContext.broadcast(scores)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file, sent.value)
        segmenter = Segmenter(pieces, n)
        for whole in batches:
            for low in range(0, whole.num_rows, 200):
                batch, rows = whole.slice(low, 200), []
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for i, (text, found) in enumerate(zip(texts, segmenter.segment(texts))):
                    rows += [(i, rank, score, ids.astype("<i4").tobytes(), pieces.decode(ids) == text) for rank, (score, ids) in enumerate(found, 1)]
                of, *columns = zip(*rows)
                kinds = (pa.int32(), pa.float64(), pa.binary(), pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *map(pa.array, columns, kinds)], ["id", "rank", "score", "ids", "exact"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(segment, f"id {kind}, rank int, score double, ids binary, exact boolean").withColumnRenamed("id", id_col)
