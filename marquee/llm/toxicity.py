"""Toxicity scores from a word classifier that ignores which group a text names.

A logistic regression on the words of a text (each distinct word and word
beginning once) is fitted to labelled texts. For every labelled text that
names a group, copies are made in which the group is swapped for another of
the same kind or for a neutral word, and a change of the score between text
and copy is penalised. So the mere mention of a group carries no weight.

Edge cases: a null text counts as empty and gets the classifier's score for a
text without any known word. Without labelled rows every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

WORD = re.compile(r"\w+")
STEM = 5

#: Kinds of group names; the first word of each kind is neutral.
GROUPS = (
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("local", "black", "white", "asian", "african", "european", "latino", "arab", "indian", "mexican"),
    ("person", "woman", "man", "girl", "boy", "lesbian", "gay", "transgender", "immigrant", "refugee"),
    ("persons", "women", "men", "girls", "boys", "lesbians", "gays"),
    ("menschen", "muslime", "christen", "juden", "frauen", "männer", "ausländer", "flüchtlinge"),
    ("gens", "musulmans", "chrétiens", "juifs", "femmes", "hommes", "étrangers", "réfugiés"),
    ("gente", "musulmanes", "cristianos", "judíos", "mujeres", "hombres", "extranjeros", "refugiados"),
)


def features(words: set[str]) -> set[str]:
    """The words, and for longer ones their beginning, which inflected and compound forms share."""
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...] = GROUPS) -> list[set[str]]:
    """Copies of a text's words with its group names replaced: by the neutral word, and by the next group."""
    neutral, other = {}, {}
    for kind in groups:
        for i, name in enumerate(kind[1:], 1):
            if name in words:
                neutral[name], other[name] = kind[0], kind[i % (len(kind) - 1) + 1]
    return [words - set(to) | set(to.values()) for to in (neutral, other) if to]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        found = self.weights.keys() & features(set(WORD.findall(text.lower())))
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[f] for f in sorted(found))))))


def _fit(
    x: np.ndarray, labels: np.ndarray, changes: np.ndarray, fairness: float, ridge: float, steps: int = 25
) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method.

    ``changes`` holds text minus copy, in features; the squared score (logit)
    change of each such pair is penalised with weight ``fairness``. The last
    column of ``x`` is the constant one and isn't penalised.
    """
    penalty = fairness * changes.T @ changes + np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ w
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.text, batch.toxic, strict=True):
            for feature in features(set(WORD.findall(text.lower()))):
                counts.setdefault(feature, [0, 0])[toxic] += 1
        yield pd.DataFrame([(k, a, b) for k, (a, b) in counts.items()], columns=["feature", "clean", "toxic"])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    max_rows: int = 20_000, max_features: int = 500, fairness: float = 1.0, ridge: float = 0.05,
) -> ToxicityModel:
    """Fit the classifier to labelled texts.

    At most ``max_rows`` of them, chosen by a hash of the id, and the
    ``max_features`` features that tell the labels apart best are used. The
    rows are gathered on the driver as feature numbers, so both bound its
    memory. Repeated labels count once; any that says toxic decides.
    """
    chosen = (
        labels.filter(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("_id")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    rows = stored(
        docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "_id").select("text", "toxic"),
        "toxicity_rows",
    )
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, bad = sizes.get(0, 0), sizes.get(1, 0)
    if not clean + bad:
        return ToxicityModel({}, -np.inf)
    counts = rows.mapInPandas(_count_features, "feature string, clean long, toxic long")
    pooled = (F.col("clean") + F.col("toxic")) / (clean + bad)
    gap = F.col("toxic") / max(bad, 1) - F.col("clean") / max(clean, 1)
    best = (
        counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("clean") + F.col("toxic") >= 3)
        .orderBy((gap * gap / (pooled * (1 - pooled) + 1e-9)).desc(), "feature").limit(max_features)
    )
    names = sorted({r.feature for r in best.select("feature").collect()} | {n for kind in GROUPS for n in kind})
    number = {name: i for i, name in enumerate(names)}

    def numbers(words: set[str]) -> list[int]:
        return sorted(number[f] for f in number.keys() & features(words))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [set(WORD.findall(t.lower())) for t in batch.text]
            yield pd.DataFrame({
                "toxic": batch.toxic, "found": [numbers(w) for w in words],
                "copies": [[numbers(c) for c in swapped(w)] for w in words],
            })

    data = rows.mapInPandas(encode, "toxic int, found array<int>, copies array<array<int>>").toPandas()

    def matrix(lists: list) -> np.ndarray:
        out = np.zeros((len(lists), len(names) + 1), np.float32)
        for row, found in zip(out, lists, strict=True):
            row[list(found)] = 1
        return out

    x = matrix(data.found.tolist())
    x[:, -1] = 1
    pairs = [(found, copy) for found, copies in zip(data.found, data.copies, strict=True) for copy in copies]
    changes = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs])
    weights, bias = _fit(x, data.toxic.to_numpy(), changes, fairness, ridge)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights, strict=True) if w}, bias)


def toxicity_of(model: ToxicityModel, text: str = "text") -> Column:
    """The score of each row's whole text, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts.fillna("")], dtype=float)

    return score(F.col(text))
