"""Grouping of spelling variants: words one letter apart, and the commonest form of each.

Similar words are found by pivotal grams. All pairs of neighbouring letters (grams) have an order,
rarest first. A word's prefix is its three first grams in that order, with all that tie with
the third, and its pivots are two grams of the prefix that share no letter, the rarest such two. A
single change spoils one pivot at most, and the other one is in the prefix of the changed word,
if that prefix reaches as far; otherwise the same holds with the words exchanged. So pivots
are looked up among prefixes, at the places and lengths that one change allows and together with
the half of the word that the change leaves alone. Only words found in this way are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.codes import MOST_WORDS, PIECE
from tablewash.workspace import new_run_dir

# Letters A to Z in either case and U+00C0 to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_GAP = re.compile("[^A-Za-zÀ-ÿ]")
_LOWER = {code: code + 32 for code in range(65, 91)}
PREFIX = 3  # grams; any three hold two that share no letter


def letter_runs(text: str) -> Iterator[list[str]]:
    """The words of a text, a bounded piece of it at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE) if at + PIECE < len(text) else None
        to = gap.start() if gap else len(text)
        yield LETTERS.findall(text, at, to)
        at = to


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", respell: Callable[[str, str], str] | None = None) -> DataFrame:
    """How often each word stands in all texts: ``word`` and ``n``. Only A-Z are lower-cased.

    ``respell`` gets a document's id as text (``''`` if null) and each word, and returns what is counted instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own: Counter[str] = Counter()
                for runs in letter_runs(text.as_py() or ""):
                    for word, n in Counter(runs).items():
                        own[word.lower() if word.isascii() else word.translate(_LOWER)] += n
                if respell:
                    doc = doc.as_py() or ""
                    for word, n in own.items():
                        total[respell(doc, word)] += n
                else:
                    total.update(own)
                if len(total) > MOST_WORDS:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def planted_typos(every: int = 97) -> Callable[[str, str], str]:
    """A ``respell`` that drops a letter of about one in ``every`` words, chosen by a checksum of document and word."""

    def respell(doc: str, word: str) -> str:
        code = zlib.crc32(f"{doc}:{word}".encode())
        if code % every:
            return word
        place = code % len(word)
        return word[:place] + word[place + 1 :]

    return respell


def pivotal_grams(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of a word's pivots and of its prefix, and the rank of the prefix's last gram."""
    order = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX - 1]
    prefix = [i for i, rank in enumerate(order) if rank <= last]
    # Left to right: the rarest gram so far that ends before this one starts, and the best two.
    single: tuple[int, int] | None = None
    best: tuple[int, int, int] | None = None
    waiting: list[int] = []
    for place in prefix:
        while waiting and waiting[0] <= place - 2:
            gram = waiting.pop(0)
            single = min(single or (order[gram], gram), (order[gram], gram))
        if single:
            pair = (single[0] + order[place], single[1], place)
            best = min(best or pair, pair)
        waiting.append(place)
    return list(best[1:]), prefix, last


def similar_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, distinct, of four letters at least) that differ by one letter inserted, deleted or replaced.

    Returns ``a`` and ``b``, each pair once in either order.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    found = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    # At most the square of the alphabet's size: 8,100 for the letters above. The ranks are the words' counts,
    # made distinct, so that a sum of ranks tells how many words two grams lead to.
    ranks, last = {}, 0
    for gram, n in sorted(found.collect(), key=lambda r: (r[1], r[0])):
        last = ranks[gram] = max(n, last + 1)
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch.word:
                pivots, prefix, reach = pivotal_grams(word, shared.value)
                rows.append((word, reach, pivots, prefix))
            yield pd.DataFrame(rows, columns=["word", "reach", "pivots", "prefix"])

    path = new_run_dir(words.sparkSession, "grams")
    words.select("word").mapInPandas(keys, "word string, reach long, pivots array<int>, prefix array<int>").write.parquet(path)
    keyed = words.sparkSession.read.parquet(path)
    # The change lies on one side of the pivot, so the word up to the gram's end or from its start on stays as it is.
    half = lambda place: F.when(F.col("left"), F.substring("word", F.lit(1), F.col(place) + 2)).otherwise(F.substr("word", F.col(place) + 1)).alias("half")
    held = keyed.select("word", "reach", F.explode("prefix").alias("place"), F.array(F.lit(True), F.lit(False)).alias("sides")).select(
        "word", "reach", "place", F.explode("sides").alias("left")
    ).select(F.col("word").alias("b"), F.col("reach").alias("reach_b"), "left", half("place"), "place", F.length("word").alias("size"))
    # A letter more or less on the left moves the pivot by one place; a replaced one moves nothing.
    moves = F.array(*[
        F.struct(F.lit(left).alias("left"), F.lit(0 if left else longer).alias("by"), F.lit(longer).alias("longer")) for left in (True, False) for longer in (-1, 0, 1)
    ])
    sought = keyed.select("word", "reach", F.explode("pivots").alias("pivot")).select("word", "reach", "pivot", F.inline(moves)).select(
        F.col("word").alias("a"), F.col("reach").alias("reach_a"), "left", half("pivot"), (F.col("pivot") + F.col("by")).alias("place"), (F.length("word") + F.col("longer")).alias("size")
    )
    met = sought.join(held, ["left", "half", "place", "size"]).where((F.col("reach_a") <= F.col("reach_b")) & (F.levenshtein("a", "b", 1) == 1))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The form that each word is a variant of, and the root that the forms lead to.

    ``words`` has ``word`` and its count ``n``; null words, those of fewer than ``shortest`` letters
    (four or more) or under ``least`` occurrences don't count, and a word that comes in several rows has
    the sum of their counts. Returns ``word``, ``form`` (of the words one letter apart the most frequent,
    ties to the smallest, if it is ``ratio`` times as frequent or more; else null), ``root`` (from the word
    along the forms to the last), ``n``, ``n_near`` (words one letter apart) and ``form_n``.
    """
    spark = words.sparkSession
    path = new_run_dir(spark, "words")
    summed = words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    summed.where(F.col("n") >= least).write.parquet(path)
    kept = spark.read.parquet(path)
    pairs = similar_words(kept)
    either = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.a", "p.b")
    near = either.join(kept.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").groupBy("a").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word"))).alias("top")
    )
    joined = kept.join(near, kept.word == near.a, "left")
    fits = -F.col("top.less") >= ratio * F.col("n")
    formed = joined.select(
        "word", F.when(fits, F.col("top.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, -F.col("top.less")).alias("form_n")
    )
    path = new_run_dir(spark, "forms")
    formed.withColumn("root", F.coalesce("form", "word")).write.parquet(path)
    formed = spark.read.parquet(path)
    # Counts at least double from form to form, so chains are short; each step doubles how far a root is followed.
    top = formed.agg(F.max("n")).first()[0] or 0
    longest, followed = max(0, (top // max(least, 1)).bit_length()), 1
    while followed < longest:
        onward = formed.where("form is not null").select(F.col("word").alias("via"), F.col("root").alias("further"))
        stepped = formed.join(onward, formed.root == onward.via, "left").withColumn("root", F.coalesce("further", "root")).drop("via", "further")
        path = new_run_dir(spark, "forms")
        stepped.write.parquet(path)
        formed, followed = spark.read.parquet(path), 2 * followed
    return formed.select("word", "form", "root", "n", "n_near", "form_n")
