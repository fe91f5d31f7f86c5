"""Rejecting unfit documents: a text classifier whose evidence is combined
with what is known of the document's site.

A logistic model over the presence of words and of punctuation runs gives each
document's evidence. Sites and their paths get posterior rejection rates by
hierarchical empirical Bayes: a path's rate is shrunk towards its site's, and
a site's towards the corpus rate, the more so the fewer documents it has. How
strongly follows from how much sites really differ. A document's odds are then
its own evidence times the odds that its path adds to the corpus rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import batch_words
from mercato.operators.marts import checked_broadcast
from mercato.session import cut_lineage

FEATURES = 1 << 18

_BYTES = np.arange(256)
_IN_WORD = (_BYTES >= 128) | np.isin(_BYTES & ~32, np.arange(65, 91))
_IN_SYMBOLS = (_BYTES > 32) & (_BYTES < 127) & ~_IN_WORD & ~np.isin(_BYTES, np.arange(48, 58))


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of each text, hashed: its words without case, its
    runs of punctuation, and how often a word repeats the one before it."""
    for words, symbols in zip(batch_words(texts, _IN_WORD), batch_words(texts, _IN_SYMBOLS), strict=True):
        repeats = 8 * np.count_nonzero(words[1:] == words[:-1]) // max(len(words), 1)
        found = np.concatenate([words, symbols, np.array([repeats], dtype=np.uint64)])
        yield np.unique(found % np.uint64(FEATURES)).astype(np.int32)


@dataclass(frozen=True)
class LogisticModel:
    """Weights by feature and the intercept."""

    weights: np.ndarray
    intercept: float

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[row].sum(dtype=np.float64) for row in rows]) + self.intercept


def fit(
    rows: list[np.ndarray], rejected: np.ndarray, least_deviation: float = 5.0, penalty: float = 1e-5, steps: int = 300
) -> LogisticModel:
    """A ridge-penalised logistic model over the telling features, by gradient
    steps scaled per weight.

    A feature is telling if its documents are rejected more or less often than
    all are, by `least_deviation` standard deviations. Without examples of
    both kinds the model rejects nothing.
    """
    weights = np.zeros(FEATURES, dtype=np.float32)
    if not rejected.any() or rejected.all():
        return LogisticModel(weights, -20.0)
    n, rate = len(rows), rejected.mean()
    columns, owners = np.concatenate(rows), np.repeat(np.arange(n, dtype=np.int32), [len(row) for row in rows])
    held = np.bincount(columns, minlength=FEATURES)
    deviation = np.bincount(columns, rejected[owners], FEATURES) - held * rate
    telling = np.flatnonzero(np.abs(deviation) > least_deviation * np.sqrt(held * rate * (1 - rate)))
    places = np.full(FEATURES, -1)
    places[telling] = np.arange(len(telling))
    columns = places[columns]
    columns, owners = columns[columns >= 0], owners[columns >= 0]
    found, intercept = np.zeros(len(telling)), 0.0
    squares, square = np.full(len(telling), 1e-12), 1e-12
    for _ in range(steps):
        logits = np.bincount(owners, found[columns], n) + intercept
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - rejected) / n
        slope = np.bincount(columns, error[owners], len(telling)) + penalty * found
        squares, square = squares + slope**2, square + error.sum() ** 2
        found -= 0.5 * slope / np.sqrt(squares)
        intercept -= 0.5 * error.sum() / np.sqrt(square)
    weights[telling] = found
    return LogisticModel(weights, float(intercept))


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = 20_000
) -> LogisticModel:
    """Fit on at most `sample` labelled documents, chosen by a hash of the id.

    `labels` has the id column and a boolean `rejected`.
    """
    chosen = labels.where(F.col(id_column).isNotNull() & F.col("rejected").isNotNull())
    chosen = chosen.select(id_column, "rejected").orderBy(F.xxhash64(id_column), "rejected").limit(sample)

    @F.pandas_udf("binary")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in features(texts.tolist())])

    rows = (
        documents.select(id_column, F.col(text_column).cast("string").alias("text"))
        .join(F.broadcast(chosen), id_column)
        .select("rejected", found("text").alias("found"))
        .limit(sample)
        .collect()
    )
    return fit([np.frombuffer(row.found, dtype=np.int32) for row in rows], np.array([row.rejected for row in rows], dtype=bool))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(n: Column, mean: Column, prior: Column) -> Column:
    """How many documents the prior is worth, from the spread of group means
    beyond what chance gives; as aggregate over groups."""
    chance = prior * (1 - prior)
    spread = F.sum(n * (mean - prior) ** 2) - F.sum(chance)
    return F.least(F.greatest(F.sum(n * chance) / F.greatest(spread, F.lit(1e-9)), F.lit(1.0)), F.lit(1e6))


def score_documents(
    documents: DataFrame,
    model: LogisticModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    path_column: str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: id, evidence (logit), site_rate, path_rate,
    reject_probability, rejected.

    Null sites and paths count as groups of their own. Null and empty texts
    have no features, only the model's intercept. Other columns are ignored.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(weights.value.logits(list(features(texts.tolist()))))

    scored = cut_lineage(
        documents.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"),
            F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
            evidence(F.col(text_column).cast("string")).alias("evidence"),
        )
    )
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = cut_lineage(scored.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), F.avg(chance).alias("mean")))
    corpus = paths.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0]
    corpus = min(max(corpus or 0.0, 1e-6), 1 - 1e-6)
    sites = paths.groupBy("site").agg(
        F.sum("n").alias("site_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("site_mean")
    )
    worth = sites.agg(_strength(F.col("site_n"), F.col("site_mean"), F.lit(corpus))).first()[0] or 1.0
    site_rate = (F.col("site_n") * F.col("site_mean") + worth * corpus) / (F.col("site_n") + worth)
    nested = cut_lineage(paths.join(sites.withColumn("site_rate", site_rate), "site"))
    worth = nested.agg(_strength(F.col("n"), F.col("mean"), F.col("site_rate"))).first()[0] or 1.0
    path_rate = (F.col("n") * F.col("mean") + worth * F.col("site_rate")) / (F.col("n") + worth)
    rates = nested.select("site", "path", "site_rate", path_rate.alias("path_rate"))
    logit = F.col("evidence") + _logit(F.col("path_rate")) - F.lit(float(np.log(corpus / (1 - corpus))))
    probability = 1 / (1 + F.exp(-logit))
    return scored.join(checked_broadcast(rates), ["site", "path"]).select(
        F.col("id").alias(id_column), "evidence", "site_rate", "path_rate",
        probability.alias("reject_probability"), (probability >= threshold).alias("rejected"),
    )
