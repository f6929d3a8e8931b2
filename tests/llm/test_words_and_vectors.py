"""Byte-pair encoding, spelling variants and whitening: whole jobs against plain versions, on small invented tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewash.llm import byte_pairs, queries, spelling, whitening

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up texts with misspelt words, odd characters, nothing at all, and one very long word; extra columns have clashing names."""
    rng = random.Random(5)
    stems = ["harbour", "lantern", "bridge", "Café", "winter", "señora", "walk", "aaaaa", "ababab"]

    def word():
        stem = rng.choice(stems)
        if rng.random() < 0.3:
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "e", "É", stem[at] * 2]) + stem[at + 1 :]
        return stem
    texts = [" ".join(word() for _ in range(rng.choice([5, 40, 300]))) for _ in range(60)]
    texts += [None, "", "  \n\t ", "it's  we'll\x1c  10² —…", "👩‍🚀 नमस्ते สวัสดี", "lan" * 3000 + "tern", texts[0], texts[0]]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i * 3, t, "x", i, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, word string, n int, ids int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t for i, t, *_ in rows}


def test_documents_are_encoded_as_by_a_plain_encoder(spark, documents, ranks_file):
    folder, texts = documents
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={})
    found = {r.doc_id: r[1:] for r in queries.encoded_documents(spark, folder).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for doc, text in texts.items():
        ids = plain.encode_ordinary(text or "")
        assert found.pop(doc) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))
    assert not found


def test_every_white_space_splits_alike_and_long_texts_in_pieces(ranks_file, monkeypatch):
    ranks = byte_pairs.read_ranks(ranks_file)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = "".join(f"a{chr(c)}b {chr(c)}{chr(c)}1" for c in [*range(0x20, 0x100), *range(0x2000, 0x2070), 0x1C, 0x85, 0x3000, 0xFEFF])
    monkeypatch.setattr(byte_pairs, "PIECE", 50)
    assert byte_pairs.Encoder(ranks).encode([text])[1].tolist() == plain.encode_ordinary(text)


def test_encoding_keeps_null_ids_and_decodes_null(spark, ranks_file):
    rows = spark.createDataFrame([(None, "oak"), (1, None), (1, None)], "doc_id long, text string")
    found = byte_pairs.decode(byte_pairs.encode(rows, ranks_file), ranks_file).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in found) == [(0, b"oak"), (1, b""), (1, b"")]
    missing = spark.createDataFrame([(None, 1)], "ids array<int>, decoded int")
    assert bytes(byte_pairs.decode(missing, ranks_file).first().decoded) == b""
    assert byte_pairs.encode(rows.where("false"), ranks_file).count() == 0


def near(a, b):
    """Whether two words differ by exactly one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_groups(counts):
    found = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        top = min(others, default=(0, None))
        found[word] = (top[1] if -top[0] >= 2 * n else None, n, len(others), -top[0] if -top[0] >= 2 * n else None)
    root = lambda w: w if found[w][0] is None else root(found[w][0])
    return sorted(((w, form, root(w), n, k, m) for w, (form, n, k, m) in found.items()), key=repr)


def test_spelling_variants_match_all_pairs(spark, documents):
    folder, texts = documents
    counts = Counter()
    for doc, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if code % 97 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    expected = plain_groups({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    found = queries.spelling_variants(spark, folder)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(expected) > 30 and sorted(map(tuple, found.collect()), key=repr) == expected


def test_words_of_few_letters_and_long_chains(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.choice([3, 4, 9, 40, 900]) for _ in range(500)}
    words |= {"z" * (5 + k): 3 * 2**k for k in range(12)}  # each the form of the one before
    rows = spark.createDataFrame([*words.items(), (None, 9), ("abcd", 99), ("zzzzy", 2)], "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(rows).collect()), key=repr) == plain_groups(words)
    assert spelling.group_variants(rows.where("false")).count() == 0


def test_whitened_vectors_match_a_plain_decomposition(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 12)) * np.exp(-np.arange(12) / 4)) @ rng.normal(size=(12, 12))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x")]  # a repeated row counts
    odd = [(900, None, "x"), (901, [None] + [0.0] * 11, "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] * 12, "x"), (904, [], "x"), (905, [1.0], "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    away = x - sums / n
    values, directions = np.linalg.eigh(away.T @ away / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = away @ directions[:, :8] / np.sqrt(values[:8])
    deviation = {i: int(((n * v - sums).astype(object) ** 2).sum()) for (i, *_), v in zip(rows, x)}
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    place = {i: k for k, (i, *_) in enumerate(rows)}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.whitened * signs[r.component] - expected[place[r.vec_id], r.component - 1]) < 1e-7
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
    assert queries.whitened_vectors(spark, str(tmp_path)).schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:double>"
    )


def test_vectors_without_variance_and_none_at_all(spark):
    column = whitening.fixed_point(F.col("v"), 10)
    flat = spark.createDataFrame([([1.0, 2.0],)] * 3 + [([1e300, 2.0, 5.0],)], "v array<double>").select(column.alias("x"))
    fitted = whitening.fit_whitening(flat, "x")
    assert fitted.n == 3 and fitted.sums == [30, 60] and not len(fitted.variances)
    assert sorted((r.whitened is None, r.whitened) for r in fitted.whiten(flat, "x").collect()) == [(False, [])] * 3 + [(True, None)]
    assert whitening.identity_error(fitted.whiten(flat, "x")) is None
    assert whitening.fit_whitening(flat.where("false"), "x") is None


def test_eigenvectors_of_repeated_and_close_eigenvalues():
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    for values in (np.repeat([1.0, 5, 9], 10), 1 + 1e-13 * np.arange(30), np.exp(-np.arange(30.0)), np.eye(30)[0]):
        matrix = (turn * values) @ turn.T
        found, vectors = whitening.eigen((matrix + matrix.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * values.max() * 30)
        assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-13
        assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-12 * np.linalg.norm(matrix)
