"""Exact top-k by inner product as a Voronoi join.

Pivots cut the space into cells. Every vector belongs to its nearest pivot's cell, and each
cell is summarised by its radius and its few members nearest the pivot. Those members give
a query a score that k rows surely reach; a cell whose radius does not allow that score
cannot hold a result. Queries are copied only to the cells that may, and are solved there
against all members. Large cells are divided over tasks, so a crowded one is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.workspace import new_run_dir

BLOCK = 1024  # queries solved at once
LEAST = -(2**63)  # the smallest long
LARGEST = 2.0**500  # component, so that squares stay finite


def matrix(vectors: pa.Array | pd.Series, width: int = 0) -> np.ndarray:
    """Rows of doubles from binary vectors; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, np.float64) for v in (vectors.to_pylist() if isinstance(vectors, (pa.Array, pa.ChunkedArray)) else vectors)]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(rows).T, LEAST, -LEAST - 1).astype(np.int64)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products of whole-numbered doubles; beyond 64 bits they stop at the last long."""
    wide = max(queries.shape[1], rows.shape[1], 1)
    queries, rows = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (queries, rows))
    large_q, large_r = (np.abs(m).max(1) > (2**53 / wide) ** 0.5 for m in (queries, rows))
    if not large_q.any() and not large_r.any():
        return (queries @ rows.T).astype(np.int64)
    out = np.zeros((len(queries), len(rows)), np.int64)
    out[np.ix_(~large_q, ~large_r)] = queries[~large_q] @ rows[~large_r].T
    out[large_q] = exact_products(queries[large_q], rows)
    out[np.ix_(~large_q, large_r)] = exact_products(queries[~large_q], rows[large_r])
    return out


def scaled(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
    """Ids, whole-numbered vectors and query marks of the rows whose components are all finite."""
    for batch in batches:
        ok, rows = [], []
        for i, v in enumerate(batch.column(1).to_pylist()):
            if v is not None and None not in v and np.isfinite(v := np.array(v, np.float64)).all():
                ok.append(i)
                rows.append(np.clip(np.floor(np.clip(v, -LARGEST, LARGEST) * scale), -LARGEST, LARGEST))
        yield batch.column(0).take(ok), rows, batch.column(2).take(ok)


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, pivots: int = 64, block_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, never the query itself.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``; ties go to the smaller id, and with fewer than k other rows all
    are returned. Rows whose vector is null or has null or non-finite components take no
    part, nor do null ids; shorter vectors count as filled up with zeros, components beyond
    2**500 as that, and scores beyond 64 bits as the last long. Ids are unique; other columns
    are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks"))
    first = rows.orderBy(F.xxhash64("id"), "id").select("id", "v", "asks").limit(4 * pivots).toArrow()
    chosen = [v for _, found, _ in scaled(first.to_batches(), scale) for v in found]
    centres = np.unique(matrix([v.tobytes() for v in chosen]), axis=0)[:pivots] if chosen else np.zeros((1, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, asks in scaled(batches, scale):
            if len(found):
                m = matrix([v.tobytes() for v in found], centres.shape[1])
                away = np.sqrt(np.maximum((m**2).sum(1)[:, None] - 2 * m[:, : centres.shape[1]] @ centres.T + (centres**2).sum(1), 0))
                cell = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([v.tobytes() for v in found], pa.binary()), asks, pa.array(cell), pa.array(away[np.arange(len(m)), cell])], ["id", "v", "asks", "cell", "away"]
                )

    path = new_run_dir(spark, "cells")
    rows.mapInArrow(assign, "id long, v binary, asks boolean, cell long, away double").write.parquet(path)
    stored = spark.read.parquet(path)
    cells = {r.cell: r for r in stored.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    near = stored.withColumn("place", nearest).where(F.col("place") <= k + 1).select("id", "v").toPandas()
    known, known_ids = matrix(near.v), near.id.to_numpy()
    numbers = np.array(sorted(cells), np.int64)
    radii = np.array([cells[c].radius for c in numbers]) * (1 + 1e-9) + 1e-6
    parts = np.array([-(-cells[c].n // block_rows) for c in numbers])
    part_of = F.element_at(F.array(*map(F.lit, [int(p) for c in range(len(centres)) for p in ([parts[numbers == c][0]] if c in cells else [1])])), (F.col("cell") + 1).cast("int"))
    held = stored.select("cell", F.pmod(F.xxhash64("id"), part_of).alias("part"), F.lit(LEAST).alias("floor"), "id", "v")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                ids, v = batch.column("id")[low : low + BLOCK], batch.column("v")[low : low + BLOCK]
                q = matrix(v, max(known.shape[1], centres.shape[1]))
                sure = products(q, known)
                sure[ids.to_numpy()[:, None] == known_ids] = LEAST
                floor = np.sort(sure, axis=1)[:, -k] if sure.shape[1] >= k else np.full(len(q), LEAST)
                # Rounding errors grow with the factors, not with their product, which may be small or negative.
                reach = radii * (1 + 1e-7) + 1e-7 * np.sqrt((centres[numbers] ** 2).sum(1))
                most = q[:, : centres.shape[1]] @ centres[numbers].T + np.sqrt((q**2).sum(1))[:, None] * reach
                who, where = np.nonzero(np.maximum(most, LEAST) + 1e-6 >= floor[:, None])
                who, where = np.repeat(who, parts[where]), np.repeat(where, parts[where])
                part = np.arange(len(who)) - np.searchsorted(who * len(numbers) + where, who * len(numbers) + where)
                yield pa.RecordBatch.from_arrays([pa.array(numbers[where]), pa.array(part), pa.array(floor[who]), ids.take(who), v.take(who)], ["cell", "part", "floor", "id", "v"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part of a cell comes as its members, then the queries sent there."""
        at, members, ids = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "part", "asks")], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *edges], [*edges, len(keys)]) if len(keys) else ():
                if tuple(keys[a, :2]) != at:
                    at, members, ids = tuple(keys[a, :2]), [], []
                own, v = batch.column("id").slice(a, b - a).to_numpy(), batch.column("v").slice(a, b - a)
                if not keys[a, 2]:
                    members, ids = [*members, matrix(v)], [*ids, own]
                    continue
                if len(members) > 1:
                    wide = max(m.shape[1] for m in members)
                    members, ids = [np.concatenate([np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in members])], [np.concatenate(ids)]
                if not members:
                    continue
                floors = batch.column("floor").slice(a, b - a).to_numpy()
                for low in range(0, b - a, BLOCK):
                    asking = own[low : low + BLOCK]
                    scores = products(matrix(v.slice(low, BLOCK)), members[0])
                    who, whom = np.nonzero((scores >= floors[low : low + BLOCK, None]) & (asking[:, None] != ids[0]))
                    found, other = scores[who, whom], ids[0][whom]
                    order = np.lexsort((other, -found, who))
                    who, found, other = who[order], found[order], other[order]
                    top = np.arange(len(who)) - np.searchsorted(who, who) < k
                    yield pa.RecordBatch.from_arrays([pa.array(asking[who[top]]), pa.array(other[top]), pa.array(found[top])], ["query_id", "other", "score"])

    sent = stored.where("asks").select("id", "v").mapInArrow(send, "cell long, part long, floor long, id long, v binary")
    both = held.withColumn("asks", F.lit(0)).unionByName(sent.withColumn("asks", F.lit(1)))
    solved = both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(solve, "query_id long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "other"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("other").alias(id_col), "score")
