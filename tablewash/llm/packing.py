"""Packing of tokenized documents into sequences of equal length: concatenate and cut.

All documents form one long run of tokens, which is cut every ``length`` tokens. A first
pass tokenizes, stores the ids in the shared folder and notes where each document starts
within its partition; the running sum of the partitions' totals then gives every document
its place in the whole run, and the second pass cuts each one at the window bounds it
crosses. Only the last sequence is not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.codes import MOST_WORDS, Growing, WordCodes, word_lists
from tablewash.llm.words import text_buffer
from tablewash.workspace import new_run_dir


class TokenIds:
    """Token ids of texts, with the ids of recent words kept.

    It suits tokenizers that ignore case, drop white space and never join what it separates:
    such a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.marks = {m.encode(): self.tokenizer.encode(m, add_special_tokens=False).ids for m in ",.!"}
        self.clear()

    def clear(self) -> None:
        self.codes, self.pool = WordCodes(), Growing(np.uint32)
        self.starts, self.lengths = Growing(np.int64), Growing(np.int64)

    def _learn(self) -> None:
        found, rest = [], []
        for word in self.codes.fresh:
            # A letters-only word and the mark after it are tokens apart, so a known word needs no new search.
            code = self.codes.get(word[:-1], self.lengths.size) if word[-1:] in self.marks and word[:-1].isalpha() else self.lengths.size
            if code < self.lengths.size:
                start = self.starts.rows[code]
                found.append([*self.pool.rows[start : start + self.lengths.rows[code]].tolist(), *self.marks[word[-1:]]])
            else:
                rest.append((len(found), word.decode()))
                found.append([])
        for (place, _), encoded in zip(rest, self.tokenizer.encode_batch_fast([w for _, w in rest], add_special_tokens=False)):
            found[place] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts.add(self.pool.size + np.cumsum(sizes) - sizes)
        self.lengths.add(sizes)
        self.pool.add(np.fromiter((i for ids in found for i in ids), np.uint32))
        self.codes.fresh = []

    def encode(self, text: bytes) -> np.ndarray:
        parts = []
        # Lower case, as the tokenizer does, gives fewer different words. But it might make a special token, and the
        # tokenizer first joins letters with the accents after them (U+0300 to U+037F), which small letters can do more often.
        if not any(mark in text for mark in (b"<|", b"\xcc", b"\xcd")):
            text = text.lower()
        for words in word_lists(text):
            if len(self.codes) > MOST_WORDS:
                self.clear()
            codes = self.codes.of(words)
            if self.codes.fresh:
                self._learn()
            if len(codes):
                sizes = self.lengths.rows[codes]
                shift = np.cumsum(sizes) - sizes
                parts.append(self.pool.rows[np.repeat(self.starts.rows[codes] - shift, sizes) + np.arange(sizes.sum())])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids (unsigned 32-bit, little-endian) with its partition and start there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, at = TokenIds(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                ids = [np.append(tokens.encode(data[a:b].tobytes()), np.uint32(end_id)).astype("<u4") for a, b in zip(offsets[low:], offsets[low + 1 : low + 501])]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc", "part", "part_start", "doc_tokens", "ids"],
                )
                at += int(sizes.sum())

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"doc {kind}, part long, part_start long, doc_tokens long, ids binary"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``id_col``, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (binary, unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` (from 0) and ``offset`` (place in the sequence). Each document ends with
    ``end_id``; a null or empty text is that id alone. Rows that repeat are packed as often as
    they come, null ids stay null, other columns are ignored, and no documents give no rows.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "tokens")
    tokenized(docs, tokenizer_file, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = sorted((r.part, r.tokens) for r in stored.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).collect())
    before = accumulate((t for _, t in totals), initial=0)
    bases = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part long, base long")
    begin = F.col("base") + F.col("part_start")
    first, last = F.floor(begin / length), F.floor((begin + F.col("doc_tokens") - 1) / length)
    cut = stored.join(F.broadcast(bases), "part").select(  # one row of bases per partition
        "doc", "doc_tokens", "ids", begin.alias("begin"), F.explode(F.sequence(first, last)).alias("sequence_id")
    )
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("begin"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("begin"))
    return cut.withColumns({"start": start, "length": end - start}).select(
        F.col("doc").alias(id_col), "start", "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens", "sequence_id", (F.col("begin") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )
