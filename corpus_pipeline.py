"""Preparation of a document corpus for training, in stages that each read what the last one kept.

Every stage takes (session, documents, tables folder) and returns a table; all but the last
return the columns of ``documents``. Clean documents pass all stages unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import jaccard_join, language_id, packing, queries, secrets, substring_dedup
from tablewash.llm.row_keys import with_row_keys
from tablewash.workspace import new_run_dir


# What the stages read and write; a table's other columns pass them in one, so that their names can't clash with the operators' own.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def folded(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS]
    return docs.select(*[c for c in docs.columns if c in COLUMNS], (F.struct(*others) if others else F.lit(True)).alias("other columns"))


def unfolded(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in COLUMNS else F.col("other columns")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language more likely than not.

    Where the labels teach no language, only texts without letters go.
    """
    vocabulary, languages, chances = queries.learned_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify(folded(docs), vocabulary, languages, chances)
    return unfolded(judged.where("lang_pred != 'und' and score >= 0.5"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, also where rows share a ``doc_id`` or have none."""
    keyed = with_row_keys(docs, "doc_id", "row key")
    groups = jaccard_join.near_duplicates(keyed, id_col="row key")
    return keyed.join(groups.where("`row key` = component_id").select("row key"), "row key", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages of 20 words and more that an earlier document has; what is left empty goes."""
    left = substring_dedup.remove_repeats(folded(docs)).where("n_removed = 0 or n_removed < n_words")
    return unfolded(left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secrets.find_secrets(folded(docs))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    return unfolded(clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 4,096."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read by the next."""
    docs = queries.read(spark, tables, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
