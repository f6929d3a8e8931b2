"""Removal of word sequences that the corpus has already shown earlier.

Every window of consecutive words belongs to its anchor, a word n-gram in it picked by hash,
so that equal windows meet wherever they stand. Runs of windows that are equal as a whole
are settled when they meet. Only where different runs share an anchor are the words
themselves fetched and put, shard by shard, into an FM-index, and every window is searched
backwards in its shard to find where it stands first. Windows of an anchor with very many
runs are compared by two hashes instead, first among some documents, then among all, so
that the copies of a common passage never meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewash.llm.fm_index import FmIndex
from tablewash.llm.parcels import opened, parcels, schema, sent
from tablewash.llm.row_keys import with_row_keys
from tablewash.llm.words import BASE, hash_grams, hash_words, mix, powers
from tablewash.workspace import new_run_dir

ANCHOR = 4  # words of the n-gram that decides where a window goes
CROWDED = 50_000  # different runs of one anchor from which its windows are dealt out one by one
SHARD_WORDS = 1 << 19  # words in one index, about
RUNS, GONE, WANTED, CROWD = range(4)  # kinds of parcels
_SIZE = 1 << 10  # a run is start * _SIZE + number of windows


def segments(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Runs of windows that share their anchor, the n-gram in them with the least hash.

    Equal windows have equal anchors, wherever they stand. For each run: ``text``, ``start``
    (its first word there), ``windows``, ``anchor`` and ``content``, a hash of all its words.
    """
    offsets, words, _, _ = hash_words(texts)
    if len(words) < window:
        return {k: np.zeros(0, np.uint64 if k in ("anchor", "content") else np.int64) for k in ("text", "start", "windows", "anchor", "content")}
    grams = hash_grams(words, ANCHOR)
    view = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR + 1)
    at = np.concatenate([view[k : k + 50_000].argmin(1) + np.arange(k, min(k + 50_000, len(view))) for k in range(0, len(view), 50_000)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    whole = np.arange(len(at)) + window <= offsets[text + 1]
    new = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])) & whole
    first = np.flatnonzero(new)
    ends = np.append(first[1:], len(at))
    windows = np.minimum(ends, offsets[text[first] + 1] - window + 1) - first
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers(BASE, len(words))[:-1])))
    content = (sums[first + windows + window - 1] - sums[first]) * powers(pow(BASE, -1, 1 << 64), len(words))[first]
    return {"text": text[first], "start": first - offsets[text[first]], "windows": windows, "anchor": grams[at[first]], "content": mix(content ^ windows.astype(np.uint64))}


def _least_first(anchor: np.ndarray, content: np.ndarray, of: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by anchor, content and place, and which rows are the first of their content."""
    order = np.lexsort((run, of, content, anchor))
    anchor, content = anchor[order], content[order]
    return order, np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[: len(order)]


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """``id`` and ``gone`` runs that an earlier equal run settles, and ``wanted`` runs with their ``anchors`` that need a search."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    by_doc = lambda of: (mix(of.view(np.uint64), 3) % np.uint64(buckets)).astype(np.int32)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 2000):
                batch = whole.slice(low, 2000)
                s = segments(batch.column(1), window)
                of, run = batch.column(0).to_numpy()[s["text"]], s["start"] * _SIZE + s["windows"]
                order, first = _least_first(s["anchor"], s["content"], of, run)
                kept, gone = order[first], order[~first]
                yield parcels((mix(s["anchor"][kept], 4) % np.uint64(buckets)).astype(np.int32), RUNS, [s["anchor"][kept], s["content"][kept], of[kept], run[kept]])
                yield parcels(by_doc(of[gone]), GONE, [of[gone], run[gone]], 0, 4)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for bucket, kind, base, c in opened(batches):
            if kind == RUNS:
                runs.append(np.stack([np.frombuffer(x, np.int64) for x in c]))
            else:
                of, run = (np.frombuffer(x, np.int64) for x in c[:2])
                yield parcels(np.full(len(of), bucket, np.int32), GONE, [of, run], 0, 4)
        if runs:
            runs = np.concatenate(runs, axis=1)
            order, first = _least_first(*runs)
            gone, kept = runs[:, order[~first]], runs[:, order[first]]
            yield parcels(by_doc(gone[2]), GONE, [gone[2], gone[3]], 0, 4)
            starts = np.flatnonzero(np.append(True, kept[0, 1:] != kept[0, :-1]))
            n = np.diff(np.append(starts, kept.shape[1]))
            n = np.repeat(n, n)
            for kind, rows in ((WANTED, (n > 1) & (n <= CROWDED)), (CROWD, n > CROWDED)):
                anchor, _, of, run = kept[:, rows]
                yield parcels(by_doc(of), kind, [of, run, anchor], 0, 4)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((4, 0), np.int64)]
        for _, kind, _, c in opened(batches):
            of, run = (np.frombuffer(x, np.int64) for x in c[:2])
            found.append(np.stack([of, run, np.frombuffer(c[2], np.int64) if kind != GONE else run, np.full(len(of), kind)]))
        of, run, anchor, kind = np.concatenate(found, axis=1)
        order = np.lexsort((run, of))
        of, run, anchor, kind = of[order], run[order], anchor[order], kind[order]
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.zeros(0, np.int64)
        lists = lambda rows, values: pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(np.flatnonzero(rows), starts), rows.sum()).astype(np.int32)), pa.array(values[rows]))
        anchor = np.where(kind == CROWD, 0, anchor | 1)
        for low in range(0, len(starts), 5000):
            part = slice(low, low + 5000)
            yield pa.RecordBatch.from_arrays([pa.array(of[starts[part]]), *[x.slice(low, 5000) for x in (lists(kind == GONE, run), lists(kind != GONE, run), lists(kind != GONE, anchor))]], ["id", "gone", "wanted", "anchors"])

    path = new_run_dir(spark, "runs")
    met = sent(docs.mapInArrow(split, schema(4)), parts).mapInArrow(meet, schema(4))
    kinds = "id long, gone array<long>, wanted array<long>, anchors array<long>"
    sent(met, parts).mapInArrow(gather, kinds).write.parquet(path)
    return spark.read.schema(kinds).parquet(path)


def window_hashes(words: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the windows that start at the places ``at``."""
    a, b = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    other = mix(words, 5)
    for k in range(window):
        a, b = a * np.uint64(BASE) + words[at + k], b * np.uint64(BASE) + other[at + k]
    return a.view(np.int64), b.view(np.int64)


def found_windows(of: np.ndarray, run: np.ndarray, a: np.ndarray | None = None, b: np.ndarray | None = None) -> pa.RecordBatch:
    """Windows that go, or, with their hashes, those that are the first so far."""
    hashes = [pa.nulls(len(of), pa.int64()) if x is None else pa.array(x) for x in (a, b)]
    return pa.RecordBatch.from_arrays([pa.array(of), pa.array(run), *hashes], ["id", "run", "a", "b"])


def searched_windows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``id`` and ``run`` of the wanted windows that stand earlier elsewhere."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, longest = 4 * parts, 2 * window - ANCHOR  # words of the longest run
    kind = np.dtype((np.void, 8 * longest))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                offsets, words, _, _ = hash_words(batch.column("text"))
                run, anchor = (batch.column(c).flatten().to_numpy() for c in ("wanted", "anchors"))
                row = np.repeat(np.arange(batch.num_rows), batch.column("wanted").value_lengths().to_numpy())
                of, at = batch.column("id").to_numpy()[row], offsets[row] + run // _SIZE
                alone = anchor == 0  # crowded anchors: each window for itself
                if alone.any():
                    times = run[alone] % _SIZE
                    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    one, single = np.repeat(of[alone], times), (np.repeat(run[alone] // _SIZE, times) + step) * _SIZE + 1
                    a, b = window_hashes(words, np.repeat(at[alone], times) + step, window)
                    order, first = _least_first(a, b, one, single)
                    kept, gone = order[first], order[~first]
                    by_doc = (mix(one.view(np.uint64), 3) % np.uint64(buckets)).astype(np.int32)
                    yield parcels(by_doc[kept], CROWD, [a[kept], one[kept], single[kept], b[kept]])
                    yield parcels(by_doc[gone], GONE, [one[gone], single[gone]], 0, 4)
                    of, at, run, anchor = of[~alone], at[~alone], run[~alone], anchor[~alone]
                place = np.arange(longest)
                inside = place < (run % _SIZE + window - 1)[:, None]
                held = np.where(inside, (words | np.uint64(1))[np.minimum(at[:, None] + place, len(words) - 1)], np.uint64(0))
                bucket = (mix(anchor.view(np.uint64), 4) % np.uint64(buckets)).astype(np.int32)
                yield parcels(bucket, WANTED, [anchor, of, run, np.ascontiguousarray(held).view(kind).reshape(-1)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, words, crowd = [], [], []
        for _, parcel, _, c in opened(batches):
            if parcel == GONE:
                yield found_windows(*(np.frombuffer(x, np.int64) for x in c[:2]))
            elif parcel == CROWD:
                crowd.append(np.stack([np.frombuffer(x, np.int64) for x in c]))
            else:
                heads.append(np.stack([np.frombuffer(x, np.int64) for x in c[:3]]))
                words.append(np.frombuffer(c[3], np.uint64).reshape(-1, longest))
        if crowd:
            a, of, run, b = np.concatenate(crowd, axis=1)
            order, first = _least_first(a, b, of, run)
            kept, gone = order[first], order[~first]
            yield found_windows(of[gone], run[gone])
            yield found_windows(of[kept], run[kept], a[kept], b[kept])
        if not heads:
            return
        (shard, of, run), words = np.concatenate(heads, axis=1), np.concatenate(words)
        order = np.argsort(shard, kind="stable")
        edges = np.flatnonzero(np.append(True, shard[order][1:] != shard[order][:-1]))
        cuts = edges[np.unique(np.searchsorted(edges, np.arange(0, len(order), SHARD_WORDS // longest)).clip(max=len(edges) - 1))]
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            rows = order[a:b]
            rows = rows[np.lexsort((run[rows], of[rows]))]  # so that earlier in the index is earlier in the corpus
            held = np.concatenate([words[rows], np.zeros((len(rows), 1), np.uint64)], axis=1)
            sizes = run[rows] % _SIZE + window  # with the end mark
            text = np.unique(np.append(held[np.arange(longest + 1) < sizes[:, None]], np.uint64(0)), return_inverse=True)[1][:-1]
            begin, many = np.cumsum(sizes) - sizes, run[rows] % _SIZE
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            starts = np.repeat(begin, many) + step
            again = FmIndex(text, longest + 1).first_places(starts, window, text) < starts
            found = (np.repeat(run[rows] // _SIZE, many) + step)[again] * _SIZE + 1
            yield found_windows(np.repeat(of[rows], many)[again], found)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.stack([batch.column(c).to_numpy() for c in ("a", "b", "id", "run")]) for batch in batches]
        if left:
            a, b, of, run = np.concatenate(left, axis=1)
            order, first = _least_first(a, b, of, run)
            yield pa.RecordBatch.from_arrays([pa.array(of[order[~first]]), pa.array(run[order[~first]])], ["id", "run"])

    wanted = docs.join(runs.where(F.size("wanted") > 0).select("id", "wanted", "anchors"), "id")
    path, kinds = new_run_dir(spark, "windows"), "id long, run long, a long, b long"
    sent(wanted.mapInArrow(fetch, schema(4)), parts).mapInArrow(search, kinds).write.parquet(path)
    found = spark.read.schema(kinds).parquet(path)
    crowded = found.where("a is not null").repartition(parts, "a", "b").mapInArrow(settle, "id long, run long")
    return found.where("a is null").select("id", "run").union(crowded)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", rejoin: bool = False) -> DataFrame:
    """Take out of every text the words that lie in a window standing earlier in the corpus.

    Windows are ``window`` consecutive words between ASCII white space, unchanged; earlier
    means a smaller id, an earlier row with the same id, or the same row further left. All rows and columns stay; added
    are ``n_words`` and ``n_removed``. What is kept of a text is joined by single spaces;
    texts from which nothing goes stay as they are, unless ``rejoin`` is set. Null texts count
    as empty and stay null without ``rejoin``. Ids are whole numbers and may repeat; each row
    is a text for itself. Rows without an id are neither searched nor changed.
    """
    docs, key = docs.drop("n_words", "n_removed"), f"{id_col} key"
    names, fields = docs.columns, [StructField(f.name, StringType()) if f.name == text_col else f for f in docs.schema.fields]
    docs = with_row_keys(docs, id_col, key)
    plain = docs.where(F.col(id_col).isNotNull()).select(F.col(key).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_runs(plain, window)
    searched = searched_windows(plain, runs, window).groupBy("id").agg(F.collect_list("run").alias("more"))
    none = F.array().cast("array<long>")
    gone = runs.join(searched, "id", "left").select(F.col("id").alias(f"{id_col} found"), F.concat(F.coalesce("gone", none), F.coalesce("more", none)).alias(f"{text_col} gone"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, runs in zip(batch.column(text_col), batch.column(f"{text_col} gone")):
                text = text.as_py()
                words = (text or "").encode().split()
                runs = runs.values.to_numpy() if runs.is_valid else np.zeros(0, np.int64)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs // _SIZE, 1)
                np.add.at(change, runs // _SIZE + runs % _SIZE + window - 1, -1)
                kept = np.cumsum(change)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(kept.sum()))
                texts.append(b" ".join(compress(words, kept.tolist())).decode() if n_removed[-1] or rejoin else text)
            columns = [pa.array(texts, pa.string()) if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"])

    joined = docs.join(gone, docs[key] == gone[f"{id_col} found"], "left").drop(key, f"{id_col} found")
    return joined.mapInArrow(rebuild, StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]))
