"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass gives; a
text's is the product over its words, since pieces never cross them. The probabilities are
fitted by expectation maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablewash.llm.codes import MOST_WORDS, PIECE, Growing, WordCodes
from tablewash.llm.lattice import Lattice

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # vowel signs and accents belong to the letters before them
_GAP = regex.compile(r"[^\p{L}\p{M}]")
UNKNOWN = "und"
STEP = 40  # letters that one forward pass goes on before its sums are scaled up again
RARE = 1e-7  # probability of a letter that the vocabulary lacks


def read_vocabulary(model_file: str) -> list[str]:
    """The lower-case, letters-only pieces of a SentencePiece model; a leading mark means a word's start."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and regex.fullmatch(r"▁?[\p{L}\p{M}]+", p)})


def letters_of(text: str | None) -> Iterator[list[str]]:
    """Lower-case words of a text, a bounded piece of it at a time."""
    at, text = 0, text or ""
    while at < len(text):
        gap = _GAP.search(text, at + PIECE) if at + PIECE < len(text) else None
        to = gap.start() if gap else len(text)
        yield WORDS.findall(text[at:to].lower())
        at = to


def marked(words: list[str]) -> list[str]:
    return ["▁" + word for word in words]


def forward(pieces: np.ndarray, chances: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """Sums over all segmentations of each word's starts: ``[word, end, language]``. ``chances``: by piece plus 2 and language.

    ``known`` has the sums of the first ends, where a pass goes on from an earlier one."""
    sums = np.zeros((*pieces.shape[:2], chances.shape[1]))
    sums[:, 0] = 1
    if known is not None:
        sums[:, : known.shape[1]] = known
    for end in range(1 if known is None else known.shape[1], pieces.shape[1]):
        for size in range(1, min(end, pieces.shape[2] - 1) + 1):
            found = np.flatnonzero(pieces[:, end, size])
            sums[found, end] += sums[found, end - size] * chances[pieces[found, end, size]]
    return sums


def word_scores(words: list[str], lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """Log probabilities ``[word, language]`` of whole words, summed over all segmentations.

    Sums of many factors would vanish, so after every ``STEP`` letters those that later pieces can build on are scaled up."""
    back, step = lattice.longest, max(STEP, lattice.longest)
    scores, live, at = np.zeros((len(words), chances.shape[1])), np.arange(len(words)), 0
    known = np.zeros((len(words), back + 1, chances.shape[1]))
    while len(live):
        parts = [words[k][max(at - back, 0) : at + step] for k in live.tolist()]
        for places, pieces, sizes in lattice.blocks(parts):
            own, rows = live[places], np.arange(len(places))
            sums = forward(pieces, chances, known[own] if at else None)
            for k in range(back + 1):
                known[own, k] = sums[rows, np.maximum(sizes - back + k, 0)]
            top = np.maximum(known[own].max(1), 1e-300)
            known[own] /= top[:, None]
            scores[own] += np.log(top)
        at += step
        ended = np.fromiter((len(words[k]) <= at for k in live.tolist()), bool, len(live))
        scores[live[ended]] += np.log(known[live[ended], back] + 1e-300)
        live = live[~ended]
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in some words, over all their segmentations, by the pieces' ``chances``."""
    chances = np.concatenate([[0, RARE], chances])
    expected = np.zeros(len(chances))
    for places, pieces, sizes in lattice.blocks(words):
        words_here, ends = np.arange(len(sizes)), pieces.shape[1]
        alpha, beta, arcs = np.zeros((ends, len(sizes))), np.zeros((ends, len(sizes))), []
        alpha[0] = 1
        for end in range(1, ends):
            for size in range(1, min(end, pieces.shape[2] - 1) + 1):
                found = np.flatnonzero(pieces[:, end, size])
                if len(found):
                    piece = pieces[found, end, size]
                    passed = alpha[end - size, found] * chances[piece]
                    alpha[end, found] += passed
                    arcs.append((end, size, found, piece, passed))
        beta[sizes, words_here] = counts[places] / np.maximum(alpha[sizes, words_here], 1e-300)
        shares = []
        for end, size, found, piece, passed in reversed(arcs):
            after = beta[end, found]
            shares.append(passed * after)
            beta[end - size, found] += chances[piece] * after
        if arcs:
            expected += np.bincount(np.concatenate([arc[3] for arc in reversed(arcs)]), np.concatenate(shares), len(expected))
    return expected[2:]


def fit_pieces(words: list[str], counts: np.ndarray, vocabulary: list[str], rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    lattice, chances = Lattice(vocabulary), np.full(len(vocabulary), 1 / len(vocabulary))
    for _ in range(rounds):
        expected = 0.01 + expected_pieces(marked(words), counts, lattice, chances)
        chances = expected / expected.sum()
    return chances


def train(docs: DataFrame, vocabulary: list[str], sample: int = 500, lang_col: str = "lang", text_col: str = "text", key: Column | None = None) -> tuple[list[str], np.ndarray]:
    """Languages in order and their piece probabilities, from about ``sample`` whole documents of each language.

    ``docs`` are the labelled rows to learn from; those with a null language don't count.
    ``key`` picks the sample by its hash (default: the document's ``doc_id``).
    """
    known = docs.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return [], np.zeros((len(vocabulary), 0))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))]), F.col(lang_col))
    picked = known.where(F.pmod(F.xxhash64(F.col("doc_id") if key is None else key), F.lit(1 << 20)) <= share * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                runs = (run for text in texts for part in letters_of(text) for run in part)
                found = Counter(run[k : k + STEP] for run in runs for k in range(0, len(run), STEP))  # the fit takes long runs in parts
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        chances = fit_pieces(frame.word.tolist(), frame.n.to_numpy(float), vocabulary)
        return pd.DataFrame({"lang": frame.lang.iloc[:1], "chances": [chances.tolist()]})

    counted = picked.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInPandas(count, "lang string, word string, n long")
    summed = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found = {r.lang: r.chances for r in summed.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect()}
    return sorted(found), np.array([found[k] for k in sorted(found)]).reshape(len(found), -1).T


def identify(docs: DataFrame, vocabulary: list[str], languages: list[str], chances: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior, 0 to 1) from every document's whole text.

    A text that is null or has no letter, and any text when no language was learned, gives
    ``und`` with score 0. All columns and rows of ``docs`` stay; earlier columns of these two
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    broadcast = docs.sparkSession.sparkContext.broadcast((vocabulary, languages, chances.astype(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, names, by_piece = broadcast.value
        lattice = Lattice(pieces)
        by_piece = np.concatenate([np.zeros((1, len(names))), np.full((1, len(names)), RARE), by_piece])
        codes, logs = WordCodes(), Growing(np.float64, len(names))
        for whole in batches:
            for low in range(0, whole.num_rows, 200):
                batch = whole.slice(low, 200)
                if len(codes) > MOST_WORDS:
                    codes, logs = WordCodes(), Growing(np.float64, len(names))
                found = [np.concatenate([codes.of([]), *map(codes.of, letters_of(text.as_py()))]) for text in batch.column(text_col)]
                logs.add(word_scores(marked(codes.fresh), lattice, by_piece))  # the new words of many texts at once
                codes.fresh = []
                best, sure = [], []
                for own in found:
                    if len(own) and names:
                        total = logs.rows[own].sum(0)
                        best.append(names[int(total.argmax())])
                        sure.append(float(1 / np.exp(total - total.max()).sum()))
                    else:
                        best.append(UNKNOWN)
                        sure.append(0.0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(sure, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(score, StructType([*kept.schema.fields, *added]))
