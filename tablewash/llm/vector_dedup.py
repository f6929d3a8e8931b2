"""Near-duplicate vectors by cosine, found by searching a flat neighbour graph.

The vectors are laid out in overlapping shards, each vector in the cells of its nearest
centres; there are as many centres as keep the cells small. Every shard builds a graph: each
vector is linked to those of its neighbours that lead in different directions (robust
pruning) and to a few far ones. The neighbour lists of all shards are united, and each vector
is then searched from the shard's medoid; a search that comes within range goes on through
everything in range. All links are checked in double precision.

Recall is audited against a full comparison with a sample. Turned copies of some vectors,
just in range, are planted for it, so that it also tells how many lone pairs are found where
the table has few; they are not part of the result. A poor recall repeats the work with more
overlap, up to shards that hold everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.components import components
from tablewash.workspace import shared_root

DEGREE, FAR, BEAM, ALPHA = 24, 4, 24, 1.2  # neighbours kept, how many of them are far ones, candidates followed, and how much nearer another way must be
FEW, ENOUGH, MOST_ASKED = 10, 100, 3200  # links of a vector outside the large groups, how many such vectors tell the recall, and vectors compared for it at most
PLANTED = 200  # turned copies
SALTS = 32  # tasks that share the rows of one vector
CELL_ROWS, SHARD_ROWS = 800, 2000  # vectors in a cell on average, and in a shard at most; larger cells are dealt out in pairs of blocks
MOST_CENTRES = 10_000  # which every task holds, 5 MB of 64 dimensions; beyond some 2 million vectors the cells grow


def nearness(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines between each row of ``a`` and its row of ``b``; -2 where b is -1."""
    return np.where(b >= 0, np.einsum("ad,abd->ab", rows[a], rows[b]), -2.0)


def greedy_search(
    rows: np.ndarray, links: np.ndarray, asking: np.ndarray, starts: np.ndarray, least: float = 2.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best vectors met on the way from ``starts`` to each asking vector, which were met at all, and which of them are in range."""
    at = np.arange(len(asking))[:, None]
    met = np.zeros((len(asking), len(rows) + 1), bool)  # the last column takes the fillers
    met[at, starts] = True
    pool, near = starts, nearness(rows, asking, starts)
    close = np.zeros_like(met)
    close[at, starts] = near >= least
    done = pool < 0
    while not done.all():
        best = np.where(done, -3, near).argmax(1)[:, None]
        more = ~np.take_along_axis(done, best, 1)
        np.put_along_axis(done, best, True, 1)
        new = np.where(more, links[np.take_along_axis(pool, best, 1)[:, 0]], -1)
        new = np.where(met[at, new], -1, new)
        met[at, new] = True
        fresh = nearness(rows, asking, new)
        close[at, new] = fresh >= least
        pool, near = np.concatenate([pool, new], 1), np.concatenate([near, fresh], 1)
        done = np.concatenate([done, new < 0], 1)
        if pool.shape[1] > BEAM:
            top = np.argpartition(-near, BEAM - 1, axis=1)[:, :BEAM]
            pool, near, done = (np.take_along_axis(x, top, 1) for x in (pool, near, done))
    return pool, met[:, :-1], close[:, :-1]


def pruned_neighbours(near: np.ndarray, most: int) -> np.ndarray:
    """For each vector its nearest others (-1: none), of which none is much nearer to an earlier one than to it; ``near`` has all cosines."""
    n = len(near)
    wide, of = min(2 * DEGREE, n), np.arange(n)
    candidates = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
    candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1, kind="stable"), 1)
    own = np.take_along_axis(near, candidates, 1)
    alive, out = candidates != of[:, None], np.full((n, most), -1)
    for k in range(most):
        some = alive.any(1)
        if not some.any():
            break
        pick = candidates[of, alive.argmax(1)]
        out[some, k] = pick[some]
        alive &= (ALPHA**2 * (1 - near[pick[:, None], candidates]) > 1 - own) & (candidates != pick[:, None])
    return out


def build_graph(rows: np.ndarray) -> np.ndarray:
    """Neighbours of each vector (-1: none), the last ones picked at random, so that every part can be reached."""
    single = rows.astype(np.float32)
    far = np.random.default_rng(5).integers(0, len(rows), (len(rows), FAR))
    return np.concatenate([pruned_neighbours(single @ single.T, DEGREE - FAR), far], 1)


def in_range(rows: np.ndarray, links: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of a shard have a cosine of at least ``least``, as the search finds them."""
    n, single = len(rows), rows.astype(np.float32)
    medoid = (rows @ rows.mean(0)).argmax()
    found = np.zeros((n, n), bool)
    for low in range(0, n, 500):
        asking = np.arange(low, min(low + 500, n))
        _, met, close = greedy_search(single, links, asking, np.full((len(asking), 1), medoid), least - 1e-5)
        who, whom = np.nonzero(close)
        while len(who):
            sure = np.einsum("ad,ad->a", rows[asking[who]], rows[whom]) >= least
            who, whom = who[sure], whom[sure]
            found[asking[who], whom] = True
            who, whom = np.repeat(who, links.shape[1]), links[whom].ravel()
            new = np.unique((who * n + whom)[(whom >= 0) & ~met[who, whom]])
            who, whom = new // n, new % n
            met[who, whom] = True
    np.fill_diagonal(found, False)
    return found | found.T


def local_groups(found: np.ndarray) -> np.ndarray:
    """The least row that each row reaches."""
    group = np.arange(len(found))
    who, whom = np.nonzero(found)
    while len(who):
        least = group.copy()
        np.minimum.at(least, who, group[whom])
        least = least[least]
        if (least == group).all():
            break
        group = least
    return group


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v``, the vector divided by its length as bytes of doubles; null where it has no direction."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch.column(1).to_pylist():
                v = np.array(v if v and None not in v else [0.0], np.float64)
                top = np.abs(v).max()
                v = v / top if 0 < top < np.inf else v * np.nan  # against overflow
                out.append((v / np.sqrt((v * v).sum()) + 0.0).tobytes() if np.isfinite(v).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "v"])

    return vectors.mapInArrow(scale, "id long, v binary")


def stacked(vectors: pd.Series) -> np.ndarray:
    rows = [np.frombuffer(v, np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def spread_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Vectors of a sample that are far from each other, so that near ones share a cell."""
    kept = sample[:1]
    for low in range(1, len(sample), 256):
        part = sample[low : low + 256]
        part = part[(part @ kept.T).max(1) < 0.8]
        near, own = part @ part.T >= 0.8, []
        for i in range(len(part)):
            if not near[i, own].any():
                own.append(i)
        kept = np.concatenate([kept, part[own]])
        if len(kept) >= most:
            break
    return kept[:most]


def turned(rows: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at a given cosine from each row, in random directions."""
    away = np.random.default_rng(6).normal(size=rows.shape)
    away -= (away * rows).sum(1)[:, None] * rows
    length = np.sqrt((away * away).sum(1))[:, None]
    out = np.where(length > 1e-6, cosine * rows + np.sqrt(max(1 - cosine**2, 0)) * away / np.maximum(length, 1e-6), rows)
    return out / np.sqrt((out * out).sum(1))[:, None]


def overlap_needed(rows: np.ndarray, centres: np.ndarray, least: float) -> int:
    """In how many cells each vector must be for 98 of 100 pairs that are just in range to share one."""
    place = lambda v: np.argsort(np.argsort(-(v @ centres.T), axis=1), axis=1)
    return int(np.quantile(np.maximum(place(rows), place(turned(rows, least))).min(1) + 1, 0.98, method="higher"))


def laid_out(first: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Every vector once for each of its shards: ``cell`` and ``low``/``high`` block, with all its ``cells`` and its ``block`` there."""

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = stacked(frame.v)
            wide = min(rows.shape[1], centres.shape[1])
            cells = np.argsort(-(rows[:, :wide] @ centres[:, :wide].T), axis=1)[:, :overlap]
            yield frame.assign(cells=list(np.sort(cells, axis=1)))

    placed = first.mapInPandas(nearest, "id long, v binary, copies long, cells array<long>").withColumn("cell", F.explode("cells")).checkpoint()
    blocks = F.when(F.count("*") > SHARD_ROWS, F.ceil(F.count("*") / (SHARD_ROWS // 2))).otherwise(1).cast("int")
    sizes = placed.groupBy("cell").agg(blocks.alias("blocks"))  # a row for each centre
    blocked = placed.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")))).alias("other")
    return blocked.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def linked(first: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """``id``, the ``links`` found (copies counted) and the least id of its group, for every shard with a link."""
    shards, key = laid_out(first, centres, overlap), ["cell", "low", "high"]

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids, links = frame.id.to_numpy(), build_graph(stacked(frame.v))
        return pd.DataFrame({"id": ids, "near": [ids[row[row >= 0]] for row in links]})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        ids, copies = frame.id.to_numpy(), frame.copies.to_numpy()
        links = np.full((len(ids), max(map(len, frame.near), default=0) + 1), -1)
        for i, near in enumerate(frame.near):  # those of other shards aren't here
            near = np.asarray(near, np.int64)
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            links[i, : (ids[at] == near).sum()] = at[ids[at] == near]
        found = in_range(stacked(frame.v), links, least)
        cell, low, high, blocks = frame.loc[0, ["cell", "low", "high", "blocks"]]
        cells, block = np.stack(frame.cells), frame.block.to_numpy()
        earlier = np.unique(cells[cells < cell])  # a pair counts in the first shard that both are in
        member = np.zeros((len(ids), len(earlier)), np.float32)
        who, which = np.nonzero(cells < cell)
        member[who, np.searchsorted(earlier, cells[who, which])] = 1
        after = (block + 1) % blocks
        first_block = (np.minimum(block, after) == low) & (np.maximum(block, after) == high)
        own = found & (member @ member.T == 0) & ((block[:, None] != block) | first_block[:, None])
        real = copies > 0
        out = pd.DataFrame({"id": ids, "links": own @ copies, "least": ids[local_groups(found & real & real[:, None])]})
        return out[found.any(1)]

    near = shards.groupBy(*key).applyInPandas(build, "id long, near array<long>")
    united = near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return shards.join(united, "id").groupBy(*key).applyInPandas(search, "id long, links long, least long").checkpoint()


def true_links(first: DataFrame, least: float, sample: int) -> tuple[pd.Series, bool]:
    """The links of planted and of hash-picked vectors by a full comparison, and whether these say enough about all.

    The sample grows from ``sample`` vectors until ``ENOUGH`` of them have links, but few, since
    vectors of large groups say nothing about pairs that stand alone.
    """
    links, total = pd.Series(dtype=np.int64), first.count()
    while True:
        asked = first.orderBy(F.col("copies") > 0, F.xxhash64("id"), "id").limit(sample).toPandas().iloc[len(links) :]
        rows, ids = stacked(asked.v), asked.id.to_numpy()

        def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n = np.zeros(len(ids), np.int64)
            for frame in frames:
                other, copies = stacked(frame.v), frame.copies.to_numpy()
                wide = min(other.shape[1], rows.shape[1])
                for low in range(0, len(ids), 500):
                    part = slice(low, low + 500)
                    near = (rows[part, :wide] @ other[:, :wide].T >= least) & (ids[part, None] != frame.id.to_numpy())
                    n[part] += near @ copies
            yield pd.DataFrame({"id": ids[n > 0], "n": n[n > 0]})

        found = first.mapInPandas(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
        links = pd.concat([links, found.set_index("id").n.reindex(ids, fill_value=0)])
        enough = len(links) >= total or links.between(1, FEW).sum() >= ENOUGH
        if enough or sample >= MOST_ASKED:
            return links[links > 0], bool(enough)
        sample = min(4 * sample, MOST_ASKED)


def measured_recall(counts: DataFrame, links: pd.Series) -> float:
    """The mean share of its links that a vector keeps, among those with few or those with many, whichever is lower."""
    asked = counts.sparkSession.createDataFrame(pd.DataFrame({"id": links.index.astype(np.int64)}))
    found = counts.join(F.broadcast(asked), "id").toPandas().set_index("id").links.reindex(links.index, fill_value=0)
    return float((found / links).groupby(links <= FEW).mean().min())


def with_planted(first: DataFrame, rows: np.ndarray, least: float) -> DataFrame:
    """The vectors and turned copies of some, just in range of them, which have ids of their own and count as no copy."""
    low, high = first.agg(F.min("id"), F.max("id")).first()
    start = high + 1 if high < 2**62 else low - len(rows)
    copies = turned(rows, min(least + 1e-3, 1.0))
    planted = pd.DataFrame({"id": np.arange(start, start + len(rows)), "v": [v.tobytes() for v in copies], "copies": 0})
    return first.union(first.sparkSession.createDataFrame(planted, first.schema))


def near_vectors(vectors: DataFrame, least: float = 0.95, sample: int = 400, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    Returns for every row ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable), ``kept`` (it is that one) and the ``recall``
    measured on ``sample`` vectors or more (1 for a table without vectors); one below 0.9 that
    no overlap mends is an error. Vectors that are null, zero or hold null or non-finite
    components have no links; shorter ones count as filled up with zeros. Equal vectors are
    taken as one. Ids are unique and not null (rows without one are left out).
    """
    shared_root(vectors.sparkSession)
    rows = unit_vectors(vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector_col)).checkpoint()
    first = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "v", "copies").checkpoint()
    total, recall = first.count(), 1.0
    if total:
        cells = min(total // (CELL_ROWS // 4) + 1, MOST_CENTRES)  # each vector is in about four
        picked = stacked(first.orderBy(F.xxhash64("id"), "id").limit(max(2 * cells, PLANTED)).toPandas().v)
        centres = spread_centres(picked, cells)
        asked = with_planted(first, picked[:PLANTED], least).checkpoint()
        links, _ = true_links(asked, least, sample)
        overlap = overlap_needed(picked[:500], centres, least)
        while True:
            found = linked(asked, centres, overlap, least)
            counts = found.groupBy("id").agg(F.sum("links").alias("links"))
            recall = measured_recall(counts, links) if len(links) else 1.0
            if recall >= 0.95 or overlap >= len(centres):
                break
            overlap = min(2 * overlap, len(centres))
        if recall < 0.9:
            raise RuntimeError(f"only {recall:.0%} of the links were found")
        groups = components(found.select("id", "least"))
        first = first.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    else:
        first = first.withColumns({"links": F.lit(0), "component": F.col("id")})
    # Rows find their class by vector and salt: a vector of its own is looked for under one salt, others under all.
    salt = lambda of: F.pmod(F.xxhash64(of), F.lit(SALTS))
    salts = F.explode(F.when(F.col("copies") > 1, F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).otherwise(F.array(salt("id")))).alias("salt")
    classes = first.select("v", salts, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.withColumn("salt", salt("id")).join(classes, ["v", "salt"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"), F.lit(recall).cast("double").alias("recall")
    )
