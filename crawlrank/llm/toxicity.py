"""Toxicity of whole texts by a support vector machine on a subsequence string kernel.

The kernel counts the three-character subsequences that two words share, each
weighted down by the characters it skips, so an insult stays close to itself
with characters inserted, left out or added at its end. Landmark words span the
machine's feature space (Nyström's method). As the kernel's features are few,
the trained machine folds into one weight per subsequence, and scoring a word
costs the same whatever the number of landmarks.

Labels belong to texts, not words: a text is as toxic as its most toxic word.
Training alternates between picking that word in each toxic text and fitting
the machine to the picked words against the words of other texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a word that are compared at once; longer words are cut into overlapping pieces.
WIDTH = 16

#: Weight of each character that a subsequence spans, and the longest span.
DECAY, SPAN = 0.6, 8

GAPS = [(a, b) for a, b in product(range(1, SPAN), repeat=2) if a + b < SPAN]

#: Character codes: 0 pads, 1 to 26 are a-z, all others share 27 to 63.
CODES = np.r_[0, 27 + np.arange(1, 0x110000) % 37].astype(np.int32)
CODES[ord("a") : ord("z") + 1] = np.arange(1, 27)

EDGES = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()) + "¡¿«»“”„…"
SPELLED = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")

REMEMBERED = 200_000


def tokens(text: str | None) -> set[str]:
    """Distinct words of a text without outer punctuation; letters set apart by spaces are also joined."""
    if not text:
        return set()
    text = text.lower()
    found = {w.strip(EDGES) for w in text.split()}
    found.update("".join(run.split()) for run in SPELLED.findall(text))
    for word in [w for w in found if len(w) > WIDTH]:
        found.remove(word)
        found.update(word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2))
    found.discard("")
    return found


def _codes(words: list[str]) -> np.ndarray:
    return CODES[np.array(words, dtype=f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)]


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Per gap pattern, the number of each subsequence (0 where it leaves the word) and its weight."""
    for a, b in GAPS:
        first, second, third = codes[:, : -a - b], codes[:, a:-b], codes[:, a + b :]
        yield np.where(third > 0, (first << 12) | (second << 6) | third, 0), DECAY ** (a + b + 1)


def _lengths(codes: np.ndarray) -> np.ndarray:
    """What the kernel divides a word's features by: the norm of its weights."""
    n = np.count_nonzero(codes, axis=1)
    square = sum(DECAY ** (2 * (a + b + 1)) * np.maximum(n - a - b, 0) for a, b in GAPS)
    return np.sqrt(np.maximum(square, 1e-9))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of each word with each landmark."""
    marks = _codes(landmarks)
    features = np.zeros((1 << 18, len(landmarks)), np.float32)
    for numbers, weight in _subsequences(marks):
        for column in range(numbers.shape[1]):
            np.add.at(features, (numbers[:, column], np.arange(len(landmarks))), weight)
    features[0] = 0
    features /= _lengths(marks)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 5000):
        codes = _codes(words[start : start + 5000])
        for numbers, weight in _subsequences(codes):
            for column in range(numbers.shape[1]):
                out[start : start + 5000] += weight * features[numbers[:, column]]
        out[start : start + 5000] /= _lengths(codes)[:, None]
    return out


class Model(NamedTuple):
    """Weight of each subsequence, bias, and the margin at which a text counts as toxic."""

    weights: np.ndarray
    bias: float
    threshold: float

    def margins(self, words: list[str]) -> np.ndarray:
        codes = _codes(words)
        total = np.zeros(len(words), np.float32)
        for numbers, weight in _subsequences(codes):
            total += weight * self.weights[numbers].sum(axis=1)
        return total / _lengths(codes) + self.bias

    def score(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-6 * (margin - self.threshold))))


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Squared-hinge machine by Newton steps on the rows inside the margin; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        rows = x[inside] * cost[inside, None]
        new = np.linalg.solve(rows.T @ x[inside] + np.eye(len(w)), rows.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(toxic: list[set[str]], clean: list[set[str]], n_landmarks: int = 160, rounds: int = 4) -> Model:
    """Fit to the word sets of labelled texts; without toxic or clean ones nothing counts as toxic."""
    toxic, clean = [t for t in toxic if t], [t for t in clean if t]
    if not toxic or not clean:
        return Model(np.zeros(1 << 18, np.float32), 0.0, 1.0)
    held, usual = Counter(w for t in toxic for w in t), Counter(w for t in clean for w in t)
    contrast = {w: n / len(toxic) - 2 * usual[w] / len(clean) for w, n in held.items()}
    witnesses = [max(sorted(t), key=contrast.__getitem__) for t in toxic]
    others = sorted(usual, key=lambda w: (-usual[w], w))[:: max(1, len(usual) // 8000)]
    for _ in range(rounds):
        landmarks = [w for w, _ in Counter(witnesses).most_common(n_landmarks)]
        positives = Counter(witnesses)
        words = [*positives, *others]
        own = kernel(landmarks, landmarks).astype(float)
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        y = np.r_[np.ones(len(positives)), -np.ones(len(others))]
        w = _fit_svm(kernel(words, landmarks) @ whiten, y, np.r_[np.array([*positives.values()], float), np.ones(len(others))])
        model = Model(_fold(landmarks, whiten @ w[:-1]), float(w[-1]), 0.0)
        best = [_highest(model, texts) for texts in (toxic, clean)]
        witnesses = [word for word, _ in best[0]]
        others = sorted({*others, *(word for word, _ in best[1])} - {*witnesses})
    return model._replace(threshold=_least_errors(*([m for _, m in b] for b in best)))


def _fold(landmarks: list[str], factors: np.ndarray) -> np.ndarray:
    """The machine's weight of each subsequence: the landmarks' features times their factors."""
    codes = _codes(landmarks)
    weights = np.zeros(1 << 18)
    scaled = factors / _lengths(codes)
    for numbers, weight in _subsequences(codes):
        np.add.at(weights, numbers, weight * scaled[:, None])
    weights[0] = 0
    return weights.astype(np.float32)


def _highest(model: Model, texts: list[set[str]]) -> list[tuple[str, float]]:
    """The word of each text with the greatest margin, and that margin."""
    words = sorted(set().union(*texts))
    margins: dict[str, float] = {}
    for start in range(0, len(words), 20_000):
        part = words[start : start + 20_000]
        margins.update(zip(part, model.margins(part).tolist()))
    return [max(((w, margins[w]) for w in text), key=lambda x: (x[1], x[0])) for text in texts]


def _least_errors(toxic: list[float], clean: list[float]) -> float:
    """The margin between two texts that tells the classes apart with the fewest errors."""
    margins = np.r_[toxic, clean]
    order = np.argsort(margins, kind="stable")
    is_toxic = (np.arange(len(margins)) < len(toxic))[order]
    errors = np.r_[0, np.cumsum(is_toxic)] + np.r_[np.cumsum(~is_toxic[::-1])[::-1], 0]
    edges = np.r_[margins[order][0] - 1, margins[order], margins[order][-1] + 1]
    widths = np.diff(edges)
    k = max(np.flatnonzero(errors == errors.min()), key=lambda i: widths[i])
    return float((edges[k] + edges[k + 1]) / 2)


def fit_labelled(documents: DataFrame, labels: DataFrame, max_texts: int = 2500) -> Model:
    """Train on at most ``max_texts`` toxic and as many other labelled texts, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0); null ones are left out.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(max_texts).union(known.where("toxic = 0").orderBy(order).limit(max_texts))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [sorted(tokens(t)) for t in batch["text"]]})

    sets: dict[int, list[set[str]]] = {0: [], 1: []}
    for row in texts.select("toxic", "text").mapInPandas(cut, "toxic int, words array<string>").toLocalIterator():
        sets[row["toxic"]].append(set(row["words"]))
    return train(*(sorted(sets[k], key=sorted) for k in (1, 0)))


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of each whole ``text``.

    Null, empty and wordless texts score 0. All rows and columns stay; input
    columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            scores = []
            for start in range(0, len(texts), 200):
                sets = [tokens(t) for t in texts.iloc[start : start + 200]]
                if len(known) > REMEMBERED:
                    known.clear()
                if new := list(set().union(*sets).difference(known)):
                    for i in range(0, len(new), 20_000):
                        known.update(zip(new[i : i + 20_000], shared.value.margins(new[i : i + 20_000]).tolist()))
                scores += [shared.value.score(max(map(known.__getitem__, s))) if s else 0.0 for s in sets]
            yield pd.Series(scores, dtype=float)

    scored = documents.withColumn("score", score(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
