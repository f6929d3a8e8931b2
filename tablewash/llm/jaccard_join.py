"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough share a token among the first of each, however all tokens
are ordered, as long as the order is the same for all sets. Rare tokens come first here, with
ties broken by two different hashes, which gives two orders; only documents that share such a
prefix token under both are compared. Tokens of one document alone decide nothing and never
leave the first shuffle.

Documents with equal sets are taken as one. Links serve to find groups, so not every pair of
a large group is compared: each document is first held against a few others per shared
token, and what is still apart then is compared in full, unless short sketches of two sets
already differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.parcels import narrow, opened, parcels, schema, sent
from tablewash.llm.words import hash_grams, hash_words, mix
from tablewash.operators.components import components
from tablewash.workspace import new_run_dir

TOKENS, FREQUENT, SIZES = 0, 1, 2  # kinds of parcels
_OFTEN = (1 << 31) - 1
_BITS = np.uint64((1 << 48) - 1)
_TOKEN = np.dtype("V6")
HUBS = 3  # documents per shared token that all others with it are held against first
SHARE = 2000  # sets with a common token that one task holds against the others
SKETCH = 8  # 64-bit words of a set's sketch


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text (48 bits), one text after the other, and their numbers."""
    offsets, hashes, _, _ = hash_words(texts, lower=True)
    grams, found = hash_grams(hashes, words), []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = grams[a : b - words + 1] if b - a >= words else hash_grams(hashes[a:b], b - a) if b > a else grams[:0]
        own = np.sort(own & _BITS)
        found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return np.concatenate(found) if found else grams[:0], np.fromiter(map(len, found), np.int64, len(found))


def _six_bytes(tokens: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).view(_TOKEN).reshape(-1)


def _tokens(data: memoryview) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def _wide(data: memoryview, base: int, rows: int) -> np.ndarray:
    kind = {2: np.uint16, 4: np.uint32, 8: np.uint64}[len(data) // max(rows, 1) or 8]
    return (np.frombuffer(data, kind).astype(np.uint64) + np.uint64(base % (1 << 64))).view(np.int64)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits that tell how many tokens, odd or even, fell on each. Two sets differ in at least as many tokens as their sketches do in bits."""
    odd = np.bincount((mix(tokens, 7) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequent_tokens(docs: DataFrame, words: int, sample: int = 2000) -> np.ndarray:
    """Tokens in at least one of a hundred documents, as a hash-picked sample of about ``sample`` shows. They only decide the order."""
    total = docs.count()
    picked = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, sample / max(total, 1))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(shingle_sets(batch.column(1), words)[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["token", "n"])

    often = picked.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= max(20, sample // 100))
    return np.sort(np.array([r.token for r in often.select("token").collect()], np.uint64))


def prefix_table(docs: DataFrame, threshold: float, words: int) -> DataFrame:
    """``id``, set size ``n``, a digest of the set and, where a similar document is possible, ``shared`` tokens, their ``bits`` (a sketch) and the prefixes ``a`` and ``b``."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts
    frequent = frequent_tokens(docs, words)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                ids = batch.column(0).to_numpy()
                tokens, sizes = shingle_sets(batch.column(1), words)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                digests = [np.concatenate(([np.uint64(0)], np.cumsum(mix(tokens, seed))))[ends] for seed in (1, 2)]
                by_doc = (mix(ids.view(np.uint64), 3) % np.uint64(buckets)).astype(np.int32)
                yield parcels(by_doc, SIZES, [ids, sizes, *[d[1:] - d[:-1] for d in digests]])
                of, base = np.repeat(ids, sizes), int(ids.min())
                at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
                often = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
                bucket = (mix(tokens, 4) % np.uint64(buckets)).astype(np.int32)
                yield parcels(bucket[~often], TOKENS, [_six_bytes(tokens[~often]), narrow(of[~often], base)], base, 4)
                if often.any():  # these need no count; they go where their documents go
                    yield parcels(np.repeat(by_doc, sizes)[often], FREQUENT, [_six_bytes(tokens[often]), narrow(of[often], base), np.full(often.sum(), _OFTEN, np.int32)], base, 4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, of = [], []
        for bucket, kind, base, columns in opened(batches):
            if kind == TOKENS:
                tokens.append(_tokens(columns[0]))
                of.append(_wide(columns[1], base, len(tokens[-1])))
            else:
                blocks = [pa.array([c], pa.binary()) for c in map(lambda c: None if c is None else c.to_pybytes(), columns)]
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([kind], pa.int32()), pa.array([base]), *blocks], ["bucket", "kind", "base", "c0", "c1", "c2", "c3"])
        if tokens:
            tokens, of = np.concatenate(tokens), np.concatenate(of)
            order = np.argsort(tokens)
            tokens, of = tokens[order], of[order]
            starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            n = np.diff(np.append(starts, len(tokens)))
            n = np.repeat(n, n)
            keep = n > 1
            tokens, of, n = tokens[keep], of[keep], n[keep]
            if len(of):
                base = int(of.min())
                bucket = (mix(of.view(np.uint64), 3) % np.uint64(buckets)).astype(np.int32)
                yield parcels(bucket, FREQUENT, [_six_bytes(tokens), narrow(of, base), n.astype(np.int32)], base, 4)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, tokens = [], []
        for _, kind, base, c in opened(batches):
            if kind == SIZES:
                sizes.append(np.stack([np.frombuffer(x, np.int64) for x in c]))
            else:
                found = _tokens(c[0])
                tokens.append(np.stack([_wide(c[1], base, len(found)), found.view(np.int64), np.frombuffer(c[2], np.int32).astype(np.int64)]))
        if not sizes:
            return
        sizes, tokens = np.concatenate(sizes, axis=1), np.concatenate([np.zeros((3, 0), np.int64), *tokens], axis=1)
        sizes = sizes[:, np.unique(sizes[0], return_index=True)[1]]
        tokens = tokens[:, np.lexsort((tokens[1], tokens[0]))]
        tokens = tokens[:, np.append(True, (tokens[:2, 1:] != tokens[:2, :-1]).any(0))] if tokens.shape[1] else tokens
        low, high = (np.searchsorted(tokens[0], sizes[0], side) for side in ("left", "right"))
        columns = {"id": [], "n": [], "d1": [], "d2": [], "shared": [], "a": [], "b": [], "bits": []}
        for (doc, n, d1, d2), i, j in zip(sizes.T.tolist(), low.tolist(), high.tolist()):
            room = n - ceil(threshold * n - 1e-9) + 1 - (n - (j - i))
            shared = a = b = bits = None
            if room > 0 and j > i:
                shared, often = tokens[1, i:j], tokens[2, i:j]
                a, b = (shared[np.lexsort((mix(shared.view(np.uint64), seed), often))[:room]] for seed in (5, 6))
                bits = sketch(shared.view(np.uint64))
            for name, value in zip(columns, (doc, n, d1, d2, shared, a, b, bits)):
                columns[name].append(value)
            if len(columns["id"]) >= 2000:
                yield _batch(columns)
                columns = {name: [] for name in columns}
        yield _batch(columns)

    path = new_run_dir(spark, "prefixes")
    counted = sent(docs.mapInArrow(split, schema(4)), parts).mapInArrow(count, schema(4))
    kinds = "id long, n long, d1 long, d2 long, shared array<long>, a array<long>, b array<long>, bits array<long>"
    sent(counted, parts).mapInArrow(choose, kinds).write.parquet(path)
    return spark.read.schema(kinds).parquet(path)


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 4
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds)], list(columns))


def may_be_similar(n_x: str, s_x: str, n_y: str, s_y: str, threshold: float, bits: tuple[str, str] | None = None) -> Column:
    """Whether two sets of ``n`` tokens are similar enough if they have in common all that either shares with any document, or all that their sketches allow."""
    most = F.least(s_x, s_y)
    if bits:
        apart = sum(F.bit_count(F.get(bits[0], F.lit(i)).bitwiseXOR(F.get(bits[1], F.lit(i)))) for i in range(SKETCH))
        most = F.least(most, ((F.col(s_x) + F.col(s_y) - apart) / 2).cast("int"))
    return most >= threshold * (F.col(n_x) + F.col(n_y) - most) - 1e-9


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct pairs (x, y) that share a token in both prefixes and are similar enough."""
    side = lambda name: sets.select(*[F.col(c).alias(c if c == name else f"{c}_{name}") for c in ("n", "shared", "b")], F.col("id").alias(name))
    both = pairs.join(side("x"), "x").join(side("y"), "y")
    fits = (F.least("n_x", "n_y") >= threshold * F.greatest("n_x", "n_y")) & F.arrays_overlap("b_x", "b_y")
    common = F.size(F.array_intersect("shared_x", "shared_y"))
    return both.where(fits).where(common >= threshold * (F.col("n_x") + F.col("n_y") - common) - 1e-9).select("x", "y")


def pairs_across_groups(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``id``, ``other``) of different groups that share a token and may be similar by size and sketch.

    Similar sets have sizes in the same band or in neighbouring ones, each ``1 / threshold`` times as wide as the
    last. Within a band, the sets of a common token are dealt out over ``shares`` keys, so none holds them all.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / -log(threshold) + 1e-9).cast("int") if threshold < 1 else F.col("n").cast("int")
    one = placed.withColumn("band", band).withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int"))
    other = placed.select("token", F.explode(F.array(band - 1, band, band + 1)).alias("band"), "shares", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "s", "group", "bits")])
    other = other.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    fits = (F.col("group") < F.col("other_group")) & may_be_similar("n", "s", "other_n", "other_s", threshold, ("bits", "other_bits"))
    return one.join(other, ["token", "band", "share"]).where(fits).select("id", F.col("other_id").alias("other"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    Returns ``id_col``, ``n_shingles`` and ``component_id`` (the smallest id reachable over
    links) for every document. Words are what ASCII white space separates, A-Z in lower case;
    a text with fewer than ``words`` words is one shingle, a null or blank one has none and
    is linked with nothing. An id that repeats is returned once, a null id not at all; other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = prefix_table(docs, threshold, words)
    equal = table.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    sets = table.where("a is not null").join(equal, ["n", "d1", "d2"]).where("id = first").select("id", "n", "shared", "a", "b", "bits").checkpoint()
    tokens = sets.select("id", "n", F.size("shared").alias("s"), F.explode("a").alias("token"))
    # The first hub has the fewest tokens of its own, so it is the likeliest to be near all others.
    ranks = [F.struct((F.col("s") / F.col("n")) * -1, "id"), *[F.struct(F.xxhash64("id", "token", F.lit(i)), "id") for i in range(1, HUBS)]]
    hubs = tokens.groupBy("token").agg(F.count("*").alias("docs"), F.array(*[F.min_by(F.struct("id", "n", "s"), rank) for rank in ranks]).alias("hubs")).where("docs > 1")
    pair = lambda a, b: (F.least(a, b).alias("x"), F.greatest(a, b).alias("y"))
    with_hubs = tokens.join(hubs, "token").select("id", "n", "s", F.explode("hubs").alias("hub"))
    near = with_hubs.where((F.col("id") != F.col("hub.id")) & may_be_similar("n", "s", "hub.n", "hub.s", threshold))
    tested = near.select(*pair("id", "hub.id")).distinct().checkpoint()
    links = similar_pairs(tested, sets, threshold).checkpoint()
    groups = components(links)
    placed = tokens.join(groups, tokens.id == groups.node, "left").select("token", "id", "n", "s", F.coalesce("component", "id").alias("group"))
    apart = placed.groupBy("token").agg(F.min("group").alias("g1"), F.max("group").alias("g2"), F.ceil(F.count("*") / SHARE).cast("int").alias("shares")).where("g1 != g2")
    placed = placed.join(apart.select("token", "shares"), "token").join(sets.select("id", "bits"), "id").checkpoint()
    rest = pairs_across_groups(placed, threshold).select(*pair("id", "other")).distinct().join(tested, ["x", "y"], "left_anti")
    groups = components(links.union(similar_pairs(rest, sets, threshold)))
    firsts = table.join(equal, ["n", "d1", "d2"], "left").select("id", "n", F.coalesce("first", "id").alias("first"))
    return firsts.join(groups, firsts["first"] == groups.node, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
