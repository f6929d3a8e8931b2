"""Vector, address and sharding operators on small invented rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewash.llm import knn_join, queries, sharding, url_filter, vector_dedup


def test_top_products_match_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(300)]
    vectors += [(300 + i, vectors[i][1]) for i in range(50)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [0.5]), (404, [])]
    sound = {i: np.pad(np.floor(np.array(v) * 64), (0, 6 - len(v))) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()}
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    found = knn_join.top_products(rows, F.col("vec_id") % 20 == 0, k=7, pivots=8, block_rows=30).collect()
    expected = []
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert knn_join.top_products(rows.where("false"), F.lit(True)).count() == 0


def test_near_vectors_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 60)  # so that the crowded cell is dealt out in blocks
    rng = np.random.default_rng(2)
    crowd = rng.normal(size=16)
    rows = [crowd + 0.05 * rng.normal(size=16) for _ in range(150)] + [*rng.normal(size=(150, 16))]
    rows += [rows[0], rows[200], rows[200] * 2]
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("inf")] * 16)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum()
    assert {found[i].component_id for i in range(150)} == {0} and found[301].component_id == 200
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (900, 901, 902))


def test_recall_counts_lone_pairs_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ENOUGH", 20)
    rng = np.random.default_rng(3)
    crowd, alone = rng.normal(size=32), rng.normal(size=(40, 32))
    rows = np.concatenate([crowd + 0.02 * rng.normal(size=(300, 32)), alone, alone + 0.02 * rng.normal(size=(40, 32))])
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    first = spark.createDataFrame([(i, v.tobytes(), 1) for i, v in enumerate(rows)], "id long, v binary, copies long")
    links, enough = vector_dedup.true_links(first, 0.95, 10)
    assert enough and (links <= vector_dedup.FEW).sum() >= 20
    counts = spark.createDataFrame([(i, 299) for i in range(300)], "id long, links long")  # every lone pair is lost
    assert vector_dedup.measured_recall(counts, links) == 0
    nothing = vector_dedup.true_links(first.where("id >= 300 and id < 340"), 0.95, 10)
    assert len(nothing[0]) == 0 and nothing[1]


def test_shards_are_exact_and_order_is_random(spark):
    rows = spark.range(1001).select(F.when(F.col("id") > 3, F.col("id")).alias("doc_id"), F.lit(1).alias("slot")).repartition(7)
    found = sharding.shuffle_into_shards(rows, 8).toPandas()
    assert sorted(found.groupby("shard").size()) == [125] * 7 + [126]
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in found.groupby("shard"))
    assert found.doc_id.isna().sum() == 4 and found.doc_id.nunique() == 997
    assert abs(np.corrcoef(found.dropna().doc_id, found.dropna().slot)[0, 1]) < 0.15
    assert sharding.shuffle_into_shards(rows.where("false"), 8).count() == 0


def test_rows_of_one_key_are_spread(spark):
    rows = spark.range(2000).select((F.col("id") % 50).alias("doc_id")).repartition(4)
    found = sharding.shuffle_into_shards(rows, 8).toPandas().sort_values(["shard", "slot"])
    assert (found.doc_id.to_numpy()[1:] == found.doc_id.to_numpy()[:-1]).mean() < 0.06


def test_hypergeometric_draws_follow_their_law():
    rng = random.Random(4)
    drawn = Counter(sharding.draw_hypergeometric(rng, 5, 7, 4) for _ in range(20_000))
    law = {0: 35 / 495, 1: 175 / 495, 2: 210 / 495, 3: 70 / 495, 4: 5 / 495}
    assert all(abs(drawn[k] / 20_000 - p) < 0.015 for k, p in law.items())
    assert 0 <= sharding.draw_hypergeometric(rng, 10**12, 10**12, 10**9) - 5 * 10**8 + 10**6 <= 2 * 10**6


def test_address_rules_and_model(spark):
    rng = random.Random(6)
    good = [f"https://site{rng.randrange(9)}.example.net/page/{rng.choice('abc')}" for _ in range(300)]
    bad = [f"https://x{rng.randrange(10**9)}.example.net/?a={rng.randrange(10**9)}&b=2" for _ in range(300)]
    labelled = spark.createDataFrame([(u, 0) for u in good[:200]] + [(u, 1) for u in bad[:200]] + [(None, None)], "url string, blocked int")
    model = url_filter.fit_url_filter(labelled, (("org/", "allow"), ("a.org/x", "block")))
    pages = spark.createDataFrame([(u,) for u in good[200:] + bad[200:]] + [("http://B.A.org/xy?q",), ("http://ba.org#/x",), ("no scheme",), (None,)], "url string")
    found = {r.url: r for r in model.judge(pages.withColumn("rule", F.lit(1))).collect()}
    right = sum(found[u].verdict == "allow" for u in good[200:]) + sum(found[u].verdict == "block" for u in bad[200:])
    assert right >= 190
    assert tuple(found["http://B.A.org/xy?q"])[1:] == ("b.a.org", "/xy", "a.org/x", "block")
    assert tuple(found["http://ba.org#/x"])[1:] == ("ba.org", "", None, found["http://ba.org#/x"].verdict)
    assert (found[None].host, found["no scheme"].path, found[None].rule) == ("", "", None)


def test_addresses_without_a_rule_are_judged_like_those_with_one(spark, tmp_path):
    # Made-up addresses: rules block long German ones and allow short French ones, and none of them fits .net.
    long, short = "seite-{0}-{0}/angebot?id={0}&nr={0}", "p{0}"
    urls = [f"http://shop.com/de/{long.format(i)}" for i in range(200)] + [f"https://SHOP.com/fr/{short.format(i)}" for i in range(200)]
    urls += [f"http://shop.net/de/{long.format(i)}" for i in range(20)] + [f"http://shop.net/fr/{short.format(i)}" for i in range(20)]
    urls += ["http://a.example.org/es/x", "http://example.org/en/12#x", "http://example.org/en/2", "http://badexample.com/de", "no scheme", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in queries.judged_urls(spark, str(tmp_path)).collect()}
    assert found[0] == ("shop.com", "/de/seite-0-0/angebot", "com/de/", "block") and found[200] == ("shop.com", "/fr/p0", "com/fr/", "allow")
    assert [found[440 + i][2:] for i in range(3)] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow")]
    assert [found[443 + i][:3] for i in range(3)] == [("badexample.com", "/de", None), ("", "", None), ("", "", None)]
    assert {found[i][3] for i in range(400, 420)} == {"block"} and {found[i][3] for i in range(420, 440)} == {"allow"}
