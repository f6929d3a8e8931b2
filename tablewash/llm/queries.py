"""Ready-made jobs over the stored tables ``documents``, ``embeddings`` and ``pages``.

Each takes a session and the tables' folder and returns a compact result: ids, counts and
digests instead of texts. The operators' modules return the full ones.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import (
    byte_pairs, jaccard_join, knn_join, language_id, packing, secrets, segmentation, sharding, spelling, substring_dedup, url_filter, vector_dedup, whitening,
)

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack_documents(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> F.Column:
    """The quarter of the documents from which no language is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learned_languages(labelled: DataFrame) -> tuple[list[str], list[str], np.ndarray]:
    """The vocabulary, the languages (none without labels) and their piece probabilities."""
    vocabulary = language_id.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return vocabulary, *language_id.train(labelled.where(~held_out()).select("doc_id", "text", "lang"), vocabulary)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, tables, "documents")
    return language_id.identify(docs.select("doc_id", "text"), *learned_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in random order over eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every page address: the fitting rule's, else that of a model, which learns from the addresses that rules decide."""
    pages = read(spark, tables, "pages").select("page_id", "url")
    _, says = url_filter.matching_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), URL_RULES)
    labelled = pages.select("url", (says == "block").cast("int").alias("blocked"))
    return url_filter.fit_url_filter(labelled, URL_RULES).judge(pages).select("page_id", "host", "path", "rule", "verdict")


def found_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(read(spark, tables, "documents").select("doc_id", "text"), keep_text=False)
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(secrets.as_text(base), 256).alias("base_sha256"), secrets.as_text(F.col("secrets")).alias("spans"))


def top_vector_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return knn_join.top_products(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 0.75 similar."""
    return jaccard_join.near_duplicates(read(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 20-word windows that stand earlier in the corpus."""
    left = substring_dedup.remove_repeats(read(spark, tables, "documents").select("doc_id", "text"), rejoin=True)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vector_dedup.near_vectors(read(spark, tables, "embeddings"))


def segmented_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The three likeliest segmentations of every document into pieces, as the documents use these: their scores, lengths and digests."""
    docs, model = read(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model")
    found = segmentation.best_segmentations(docs, model, scores=segmentation.fit_scores(docs, model))
    return found.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "exact")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, in standard deviations from the mean.

    ``deviation`` is the squared distance from the mean, times the square of the number of vectors (null
    beyond 64 bits); ``identity_error`` tells how far the result's covariance is from the identity.
    """
    rows = read(spark, tables, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("x")).where("x is not null")
    fitted = whitening.fit_whitening(rows, "x")
    if fitted is None:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))])
    whitened = fitted.whiten(rows, "x", most=8).where("whitened is not null")
    wide = lambda c: c.cast("decimal(19,0)")
    away = F.zip_with("x", F.lit(fitted.sums), lambda x, s: wide(x * fitted.n - s) * wide(x * fitted.n - s))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)")).try_cast("long")
    places = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.lit([float(v) for v in fitted.variances[:8] / fitted.total]), F.col("place") + 1)
    return places.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of every document, as count and digest, and the digest of what they decode to."""
    file = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read(spark, tables, "documents"), file)
    return byte_pairs.decode(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Every common word of the documents, of which about one in 97 loses a letter first, with the form it is a variant of."""
    return spelling.group_variants(spelling.count_words(read(spark, tables, "documents"), respell=spelling.planted_typos()))
