"""Page address filter: explicit rules first, a boosted-tree model for the rest.

The model sees lexical features of an address only: lengths, depth, digits, entropy,
parameters and how often addresses with its host's ending were to be blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_rate")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else null. ``rules``: (``host/path``, verdict)."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def suffix_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def with_features(pages: DataFrame, suffix_rates: dict[str, float], usual_rate: float, url: str = "url") -> DataFrame:
    """Add the numbers that the model reads, in column ``features``. A null address counts as an empty one."""
    text, host, path = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda column, letters: F.length(column) - F.length(F.translate(column, letters, ""))
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    rates = F.create_map(*[F.lit(x) for pair in suffix_rates.items() for x in pair]) if suffix_rates else None
    numbers = {
        "length": F.length(text), "host_length": F.length(host), "labels": count(host, "."), "depth": count(path, "/"),
        "digit_ratio": count(text, "0123456789") / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.when(text.contains("?"), count(text, "&") + 1).otherwise(0), "hyphens": count(host, "-"),
        "suffix_rate": F.coalesce(F.try_element_at(rates, suffix_of(host)), F.lit(usual_rate)) if rates is not None else F.lit(usual_rate),
    }
    staged = pages.withColumn("features", F.struct(*[numbers[k].cast("double").alias(k) for k in FEATURES]))
    staged = staged.select(*[c for c in pages.columns if c != "features"], *[F.col(f"features.{k}").alias(f"feature {k}") for k in FEATURES])
    return VectorAssembler(inputCols=[f"feature {k}" for k in FEATURES], outputCol="features").transform(staged).drop(*[f"feature {k}" for k in FEATURES])


class UrlFilter:
    """A fitted filter: ``judge`` adds host, path, rule and verdict to pages."""

    def __init__(self, rules: Sequence[tuple[str, str]], model: Model | None, suffix_rates: dict[str, float], usual_rate: float) -> None:
        self.rules, self.model, self.suffix_rates, self.usual_rate = rules, model, suffix_rates, usual_rate

    def judge(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict`` (allow or block).

        A null address, or one without ``://``, has an empty host and path and is left to the
        model. Columns of the added names are replaced; every row stays, repeated ones too.
        """
        pages = pages.drop(*({"host", "path", "rule", "verdict", "features", "rawPrediction", "probability", "prediction"} - {url}))
        usual = F.lit("block" if self.usual_rate > 0.5 else "allow")
        if self.model is not None:
            pages = self.model.transform(with_features(pages, self.suffix_rates, self.usual_rate, url))
            usual = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
        host, path = host_of(F.col(url)), path_of(F.col(url))
        rule, says = matching_rule(host, path, self.rules)
        return pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": F.coalesce(says, usual)}).drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def fit_url_filter(
    labelled: DataFrame, rules: Sequence[tuple[str, str]] = (), sample: int = 20_000, trees: int = 10, depth: int = 4, url: str = "url", blocked: str = "blocked"
) -> UrlFilter:
    """Fit on labelled addresses (``blocked`` 0 or 1, rows with a null label don't count).

    The trees learn from about ``sample`` rows, picked by a hash of the address, and the
    ending statistics from the same rows (endings seen at least 20 times). With one kind of
    label only, or none, there is no model and every page gets the usual verdict.
    """
    known = labelled.where(F.col(blocked).isNotNull()).select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label"))
    total = known.count()
    picked = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) <= int((1 << 20) * min(1.0, sample / max(total, 1)))).persist()
    n, rate = picked.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if not 0 < rate < 1:
        return UrlFilter(rules, None, {}, rate)
    by_suffix = picked.groupBy(suffix_of(host_of(F.col("url"))).alias("suffix")).agg(F.count("*").alias("n"), F.avg("label").alias("rate"))
    rates = {r.suffix: r.rate for r in by_suffix.where("n >= 20").orderBy(F.desc("n"), "suffix").limit(1000).collect()}
    model = GBTClassifier(maxIter=trees, maxDepth=depth, minInstancesPerNode=50, seed=1).fit(with_features(picked, rates, rate).select("features", "label"))
    picked.unpersist()
    return UrlFilter(rules, model, rates, rate)
