"""Secret scan: known patterns plus strings that look too random for ordinary writing.

A long unbroken string is tested within the encoding its characters suggest. How unevenly
it uses the alphabet (chi-squared) is held against what ordinary writing of that length
would show, which gives the chance that writing looks so even; strings whose order is not
random (a runs test above and below the middle of the alphabet, and the correlation of
neighbours) are let go. Sixteen characters are too few for that: writing uses them almost as
evenly as chance does. There it counts how unlikely writing is to keep to the letters A to F,
and strings less even than random ones are let go. The chances of all strings of the corpus, by length class, then go
through the Benjamini-Hochberg procedure, so that about ``rate`` of what is reported in a
class may be false.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import erfc, log10, sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.workspace import new_run_dir

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
# How often two, or three, letters drawn from ordinary writing in European languages agree.
TWO_AGREE, THREE_AGREE = 0.065, 0.0055
A_TO_F = 0.36  # how often a letter of such writing is one of the six in hexadecimal strings
ENCODINGS = tuple((re.compile(f"{pattern}+"), alphabet) for pattern, alphabet in (
    ("[0-9]", ""), ("[0-9a-f]", "0123456789abcdef"), ("[0-9A-F]", "0123456789ABCDEF"), ("[A-Z2-7]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[a-z0-9]", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("[A-Za-z0-9+/_-]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
))
_SPAN = "kind int, start int, end int"


def log_chance_ordinary(string: str) -> float:
    """Log 10 of the chance that ordinary writing of this length uses its alphabet as evenly, or keeps to hexadecimal letters; 0 if the order is not random."""
    alphabet = next(a for pattern, a in ENCODINGS if pattern.fullmatch(string))
    n, k = len(string), len(alphabet)
    if not k or not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
        return 0.0
    places = [alphabet.index({"-": "+", "_": "/"}.get(c, c)) for c in string]
    chi = sum(places.count(p) ** 2 for p in set(places)) * k / n - n
    above = [p >= k / 2 for p in places]
    high = sum(above)
    low = n - high
    runs, usual = 1 + sum(a != b for a, b in zip(above, above[1:])), 1 + 2 * high * low / n
    spread = sqrt(max((usual - 1) * (usual - 2) / (n - 1), 1e-9))
    mean = sum(places) / n
    together = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:])) / max(sum((p - mean) ** 2 for p in places), 1e-9)
    if abs(runs - usual) > 3.3 * spread or abs(together) * sqrt(n) > 3.3:
        return 0.0
    if k == 16:
        return sum(map(str.isalpha, string)) * log10(A_TO_F) if chi <= k - 1 + 3.3 * sqrt(2 * (k - 1)) else 0.0
    expected = k * (1 - TWO_AGREE) + n * (k * TWO_AGREE - 1)
    deviation = sqrt(4 * n * k * k * (THREE_AGREE - TWO_AGREE**2) + 2 * k)
    return log10(max(erfc((expected - chi) / deviation / sqrt(2)) / 2, 1e-300))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, in code points, by start and then kind."""
    found, small = [], text.lower()
    if any(name in small for name in NAMES):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def unbroken_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """Long strings outside the known spans, each with its log chance."""
    found, at, reach = [], 0, 0
    for start, end in (m.span() for m in UNBROKEN.finditer(text)):
        while at < len(known) and known[at][1] < end:  # both are in order, so each is passed once
            reach = max(reach, known[at][2])
            at += 1
        if reach <= start:
            found.append((start, end, log_chance_ordinary(text[start:end])))
    return found


def length_class(start: Column, end: Column) -> Column:
    """Classes of doubling length: 20-31, 32-63, 64-127 and so on."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def find_secrets(docs: DataFrame, rate: float = 0.05, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets`` to every row: an array of (kind, start, end) by start, ``kind`` an index into ``KINDS``.

    Whole texts are searched; null and empty ones have no secrets. Starts and ends count code
    points, the end is exclusive. All columns of ``docs`` are stored in between (the text only
    with ``keep_text``, else it is left out), so pass only those that are needed; an earlier
    column ``secrets`` is replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("secrets")
    strings = f"{text_col} strings"
    kept = [f for f in docs.schema.fields if keep_text or f.name != text_col]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        chances = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
        for batch in batches:
            known, other = [], []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                known.append(known_spans(text))
                other.append(unbroken_strings(text, known[-1]))
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in known], spans),
                pa.array([[dict(zip(("start", "end", "chance"), s)) for s in row] for row in other], chances),
            ]
            names = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *columns], [*names, "secrets", strings])

    path = new_run_dir(spark, "secrets")
    added = StructType.fromDDL(f"secrets array<struct<{_SPAN.replace(' int', ': int')}>>, `{strings}` array<struct<start: int, end: int, chance: double>>")
    schema = StructType([*kept, *added.fields])
    docs.mapInArrow(scan, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    limits = chance_limits(found.select(F.explode(F.col(strings)).alias("s")).select("s.*"), rate)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    random = F.transform(
        F.filter(strings, lambda s: s["chance"] <= (F.coalesce(F.try_element_at(limit, length_class(s["start"], s["end"])), F.lit(-1e9)) if limits else F.lit(-1e9))),
        lambda s: F.struct(F.lit(KINDS.index("random")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    by_start = F.transform(F.array_sort(F.transform(F.concat("secrets", random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("secrets", by_start).drop(strings)


def chance_limits(strings: DataFrame, rate: float) -> dict[int, float]:
    """For each length class, the log chance up to which strings are reported (Benjamini-Hochberg, in steps of a tenth)."""
    steps = strings.groupBy(length_class(F.col("start"), F.col("end")).alias("size"), F.ceil(F.col("chance") * 10).alias("step")).count()
    limits, classes = {}, {}
    for size, step, n in steps.collect():  # at most 3,000 steps a class
        classes.setdefault(size, []).append((step, n))
    for size, counts in classes.items():
        tests, so_far = sum(n for _, n in counts), 0
        for step, n in sorted(counts):
            so_far += n
            if 10 ** (step / 10) * tests <= rate * so_far:
                limits[size] = step / 10
    return limits


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def cut_out(text: str, starts: Iterable[int], ends: Iterable[int], mark: str) -> str:
    """A text with each stretch of overlapping spans, given by start, replaced by ``mark``."""
    parts, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with each stretch of overlapping spans replaced by ``mark``; only texts with spans are sent to Python."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_out(t, a, b, mark) for t, a, b in zip(texts, starts, ends)], dtype=object)

    some = F.size(spans) > 0
    places = lambda name: F.when(some, F.transform(spans, lambda s: s[name]))
    return F.when(some, cut(F.when(some, text), places("start"), places("end"))).otherwise(text)
