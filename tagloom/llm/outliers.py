"""Quality rules: reject documents whose statistics lie far from those of their language and source.

Fixed rules come first: too few words, or too many words in repeated three-word windows. For
the others, each document's transformed statistics form a vector. The minimum covariance
determinant estimate describes the most concentrated three quarters of the vectors, so junk
doesn't shape it. A document is rejected when its Mahalanobis distance to the estimate of its
language and source is beyond the cutoff.

The estimate comes from concentration steps: measure distances, keep the nearest three
quarters, estimate again. One step is one aggregation over all documents. Vectors are first
summed by group and distance bin, so a group that holds a third of all documents still costs
a few rows a task. Steps start from medians over all documents; a group's estimate is drawn
towards the estimate over all documents as if that had ``PRIOR_ROWS`` rows, so small groups
reject nothing by chance.

Null languages and sources each form a group of their own. A null or empty text fails the
fixed rules. Every row gets a verdict, repeated rows and ids included. Other columns are
ignored.
"""

from __future__ import annotations

from collections import Counter
from math import log, log1p, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch, written
from tagloom.llm.text import column_values, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
#: Statistics of the vector, in order.
VECTOR = ("symbols", "punctuation", "upper_case", "word_length", "repetition", "variety")
#: The least spread (standard deviation) assumed of each, so that constant statistics don't reject all else.
LEAST_SPREAD = (0.15, 0.15, 0.15, 0.05, 0.3, 0.05)
KEPT_SHARE, PRIOR_ROWS, GLOBAL_STEPS, GROUP_STEPS = 0.75, 200, 3, 2
#: Squared distance, as a multiple of its expected value, beyond which a document is rejected.
CUTOFF = 12.0
BINS_PER_DOUBLING = 8
P = len(VECTOR)
PAIRS = [(i, j) for i in range(P) for j in range(i, P)]


def repeated_words(found: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(found, found[1:], found[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the transformed vector in ``VECTOR``."""
    text = text or ""
    found = words(text)
    n = len(found)
    joined = b"".join(found).decode()
    chars = len(joined)
    symbols = sum(map(text.count, SYMBOLS))
    lines = Counter(line for line in text.split("\n") if words(line)) if "\n" in text else {}
    repeated = repeated_words(found)
    counts = [n, chars, symbols, sum(c - 1 for c in lines.values()), repeated]
    letters = sum(map(str.isalnum, joined))
    upper = letters and sum(map(str.isupper, joined))
    share = lambda part, whole: log1p(10 * part / (whole + 10))
    vector = [share(symbols, n), share(chars - letters, n), share(upper, n), log((chars + 5) / (n + 1)), share(repeated, n), log(len(set(found)) + 1) / log(n + 2)]
    return counts, vector


def _measured(batches):
    for batch in batches:
        rows = [statistics(text) for text in column_values(batch, "text")]
        columns = [pa.array([r[0][i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
        vectors = [pa.array([r[1][i] for r in rows], pa.float64()) for i in range(P)]
        names = [*COUNTS, *(f"x{i}" for i in range(P))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *columns, *vectors], ["doc_id", "lang", "source", *names])


def chi_square(quantile: float, degrees: int) -> float:
    """A quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(quantile) * sqrt(spread)) ** 3


def _truncation() -> float:
    """What the covariance of the nearest ``KEPT_SHARE`` is multiplied by to estimate that of all."""
    k, x = P + 2, chi_square(KEPT_SHARE, P)
    spread = 2 / (9 * k)
    return KEPT_SHARE / NormalDist().cdf(((x / k) ** (1 / 3) - 1 + spread) / sqrt(spread))


def distance(mean: str, precision: str) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... as a multiple of its expected value."""
    off = [F.col(f"x{i}") - F.col(mean)[i] for i in range(P)]
    terms = [off[i] * off[j] * F.col(precision)[i * P + j] * (1 if i == j else 2) for i, j in PAIRS]
    return sum(terms[1:], terms[0]) / P


ESTIMATE = "mean array<double>, covariance array<double>, precision array<double>"


def _estimate(bins: pd.DataFrame, keys: list[str], prior: tuple[np.ndarray, np.ndarray] | None) -> pd.DataFrame:
    """The mean and covariance of a group's nearest vectors, from its sums by distance bin."""
    bins = bins.sort_values("bin")
    before = bins["n"].cumsum() - bins["n"]
    near = bins[before < KEPT_SHARE * bins["n"].sum()]
    n = near["n"].sum()
    mean = np.array([near[f"s{i}"].sum() for i in range(P)]) / n
    covariance = np.empty((P, P))
    for i, j in PAIRS:
        covariance[i, j] = covariance[j, i] = near[f"s{i}_{j}"].sum() / n - mean[i] * mean[j]
    covariance *= _truncation()
    if prior is not None:
        weight = n / (n + PRIOR_ROWS)
        off = mean - prior[0]
        covariance = weight * covariance + (1 - weight) * prior[1] + weight * (1 - weight) * np.outer(off, off)
        mean = prior[0] + weight * off
    return _as_row({k: [bins[k].iloc[0]] for k in keys}, mean, covariance)


def _as_row(keys: dict, mean: np.ndarray, covariance: np.ndarray) -> pd.DataFrame:
    precision = np.linalg.inv(covariance + np.diag(np.square(LEAST_SPREAD)))
    return pd.DataFrame(keys | {"mean": [mean], "covariance": [covariance.ravel()], "precision": [precision.ravel()]})


def concentrated(rows: DataFrame, keys: list[str], prior: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """One concentration step: each group's next estimate from rows that carry the present one."""
    bin_ = F.floor(F.log2(distance("mean", "precision") + 1e-6) * BINS_PER_DOUBLING).alias("bin")
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(P)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in PAIRS]
    binned = rows.groupBy(*keys, bin_).agg(F.count("*").alias("n"), *sums)
    schema = ", ".join([*(f"`{k}` string" for k in keys), ESTIMATE])

    def estimate(bins: pd.DataFrame) -> pd.DataFrame:
        return _estimate(bins, keys, prior)

    return binned.groupBy(*keys).applyInPandas(estimate, schema)


def with_estimate(rows: DataFrame, estimate: pd.DataFrame) -> DataFrame:
    """``rows`` with one estimate, given as a one-row frame."""
    array = lambda name: F.array(*map(F.lit, map(float, estimate[name].iloc[0]))).alias(name)
    return rows.select("*", array("mean"), array("precision"))


def quality_verdicts(documents: DataFrame, cutoff: float = CUTOFF, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Per document: its counts, ``base_failed`` (the fixed rules), ``distance`` and ``kept``."""
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    schema = ", ".join(["doc_id long, lang string, source string", *(f"{c} long" for c in COUNTS), *(f"x{i} double" for i in range(P))])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = by_batch(columns, _measured, schema).withColumn("base_failed", failed)
    measured = written(measured.withColumns({k: F.coalesce(k, F.lit("")) for k in ("lang", "source")}), "statistics")
    usable = measured.filter("not base_failed")

    middle = usable.agg(*(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(P))).first()
    if middle["q0"] is None:
        return measured.select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    quartiles = np.array([list(q) for q in middle])
    overall = _as_row({}, quartiles[:, 1], np.diag(((quartiles[:, 2] - quartiles[:, 0]) / 1.35) ** 2))
    for _ in range(GLOBAL_STEPS):
        overall = concentrated(with_estimate(usable, overall), []).toPandas()
    prior = (np.array(overall["mean"].iloc[0]), np.array(overall["covariance"].iloc[0]).reshape(P, P))

    keys = ["lang", "source"]
    groups = written(concentrated(with_estimate(usable, overall), keys, prior), "estimates")
    for _ in range(GROUP_STEPS - 1):
        groups = written(concentrated(usable.join(groups, keys), keys, prior), "estimates")
    judged = measured.join(groups, keys, "left").withColumn("distance", distance("mean", "precision"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
