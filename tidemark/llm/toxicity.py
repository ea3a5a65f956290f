"""Toxicity scores from weak supervision.

Many weak voters look at a text: one for each word stem or whole word that toxic texts favour, and patterns of how
many there are and how dense.  A generative model, fitted without trusting any of them, estimates how often each voter
speaks up on toxic and on clean texts and which voters repeat each other; the noisy human label is one
voter among them.  Its posterior labels train a linear classifier on what a text alone shows, which then
scores every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents that the models are fitted to, at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
STEM_SIZES = (5, 6, 7)
MOST_STEMS = 80
MOST_WORDS = 80


def stem_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents words begin with each stem of the given sizes, or are (``whole``) each word."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")

    def beginnings(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n))

    def marked(found: Column, whole: bool) -> Column:
        return F.transform(F.array_distinct(found), lambda w: F.struct(w.alias("stem"), F.lit(whole).alias("whole")))

    stems = F.flatten(F.array(*map(beginnings, STEM_SIZES)))
    every = F.concat(marked(stems, False), marked(F.filter(words, lambda w: w != ""), True))
    return (sample.select("toxic", F.explode(every).alias("s")).groupBy("s.stem", "s.whole")
            .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("fine")))


def choose_voters(sample: DataFrame) -> Voters:
    """The stems that tell toxic documents from clean ones best, none that adds letters to a better one, and
    the best whole words that no such stem begins."""
    bad, fine = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not bad or not fine:
        return Voters([], [])
    p, q = (F.col("bad") + 0.5) / (bad + 1), (F.col("fine") + 0.5) / (fine + 1)
    z = (p - q) / F.sqrt(p * (1 - p) / bad + q * (1 - q) / fine)
    place = F.row_number().over(Window.partitionBy("whole").orderBy(F.desc("z"), "stem"))
    ranked = (stem_counts(sample).where((F.col("bad") >= 3) & (p > 4 * q)).withColumn("z", z).where("z > 3")
              .withColumn("place", place).where(F.col("place") <= 20 * MOST_STEMS).orderBy("place").collect())
    chosen: list[str] = []
    for row in ranked:
        if not row.whole and len(chosen) < MOST_STEMS and not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen.append(row.stem)
    words = [row.stem for row in ranked if row.whole and not row.stem.startswith(tuple(chosen))]
    return Voters(chosen, words[:MOST_WORDS])


class Voters(NamedTuple):
    """What texts show: counts of stems and whole words, and their density."""

    stems: list[str]
    words: list[str]

    def names(self) -> list[str]:
        return [*self.stems, *self.words]

    def pattern(self) -> re.Pattern:
        whole = [re.escape(w) + r"(?![^\W\d_])" for w in sorted(self.words)]
        found = [*map(re.escape, sorted(self.stems)), *whole]
        return re.compile(r"(?<!\w)(?:" + "|".join(found) + ")" if found else "(?!)")

    def measures(self, text: str | None, pattern: re.Pattern) -> np.ndarray:
        """Count of each stem and word, of all, of different ones, and all in a thousand characters."""
        text = (text or "").lower()
        found = Counter(pattern.findall(text))
        names = self.names()
        counts = [found.get(s, 0) for s in names] if found else [0] * len(names)
        total = sum(found.values())
        return np.array([*counts, total, len(found), 1000 * total / (len(text) + 200)], float)

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Who speaks up: a voter for each stem and word, and patterns of how many and how dense they are."""
        n = len(self.names())
        total, kinds, dense = rows[:, n], rows[:, n + 1], rows[:, n + 2]
        patterns = [total >= 2, total >= 4, kinds >= 2, kinds >= 3, dense >= 0.5, dense >= 1.5]
        return np.column_stack([rows[:, :n] > 0, *patterns]).astype(float)


class LabelModel(NamedTuple):
    """How often each voter speaks up on toxic and on clean texts, its weight, and the share of toxic texts."""

    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray
    share: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        spoke = np.log(self.on_toxic / self.on_clean)
        silent = np.log((1 - self.on_toxic) / (1 - self.on_clean))
        odds = (votes * spoke + (1 - votes) * silent) @ self.weight + math.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> LabelModel:
    """Expectation maximisation from first guesses ``start``; voters that agree beyond what the label
    explains share their weight."""
    y = np.clip(start.astype(float), 0.1, 0.9)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = y.sum(), (1 - y).sum()
        on_toxic = np.clip((y @ votes + 0.5) / (toxic + 1), 1e-3, 1 - 1e-3)
        on_clean = np.clip(((1 - y) @ votes + 0.5) / (clean + 1), 1e-4, 1 - 1e-3)
        rest = votes - (y[:, None] * on_toxic + (1 - y)[:, None] * on_clean)
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
        together = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(0))
        model = LabelModel(on_toxic, on_clean, weight, float(np.clip(toxic / len(y), 0.01, 0.5)))
        y = model.posterior(votes)
    return model


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel(NamedTuple):
    voters: Voters
    weights: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        return np.log1p(rows)

    def score(self, texts: pd.Series) -> np.ndarray:
        pattern = self.voters.pattern()
        rows = np.array([self.voters.measures(t, pattern) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(self.features(rows) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the voters, the label model and the classifier to up to ``sample_rows`` labelled documents.

    Rows without a label or text take no part.  Without toxic or without clean labels every score is the
    share of toxic labels.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(id, F.col(label).alias("toxic")).dropDuplicates([id])
              .orderBy(F.xxhash64(F.col(id)), id).limit(sample_rows))
    sample = docs.where(F.col(text).isNotNull()).select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id)
    voters = choose_voters(sample)
    pattern = voters.pattern()

    @F.pandas_udf("array<double>")
    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([voters.measures(t, pattern) for t in texts])

    seen = sample.select(look("text").alias("m"), "toxic").collect()  # a few numbers for each sampled document
    width = len(voters.names()) + 3
    rows, given = np.array([r.m for r in seen], float).reshape(-1, width), np.array([r.toxic for r in seen], float)
    if not len(given) or given.min() == given.max():
        share = float(np.clip(given.mean() if len(given) else 0.01, 0.01, 0.99))
        return ToxicityModel(voters, np.array([*[0.0] * width, math.log(share / (1 - share))]))
    votes = np.column_stack([voters.votes(rows), given])
    y = fit_label_model(votes, given).posterior(votes)
    model = ToxicityModel(voters, np.zeros(0))
    return model._replace(weights=fit_linear(model.features(rows), y))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for the whole text, in place of columns so named.

    A null text scores as an empty one; every row stays.
    """
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, of(text).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
