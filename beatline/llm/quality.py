"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of
the random vectors of its neighbours in the training texts, so words used alike
point the same way. Words that training did not see often are known by
their shape (``THE!!`` and ``AND!!`` are both ``A!``). A document is the mean of its
word vectors plus two figures on repetition and length; a two-layer network
turns it into a probability, whose temperature is set on texts held back from training.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import labelled_sample, whole_text

# Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 6_000
VOCABULARY = 20_000
LEAST_COUNT = 5
DIMENSIONS = 64
NONZERO = 4
NEIGHBOURS = 2
HIDDEN = 24
STEPS = 600
# A document counts as surely good from the first probability on, and as bad below the second.
SURE_SCORE = 0.7
LEAST_SCORE = 0.5
# Words remembered by a task between documents.
CACHE_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_REPEATS = re.compile(r"([^\w\s])\1+")


def shape(word: str) -> str:
    """The word with letters, digits and repeated marks cut down to one sign each."""
    letters = _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
    return _REPEATS.sub(r"\1", _DIGITS.sub("0", letters))[:8]


class Words:
    """Word positions in the vocabulary: the word itself, else its shape, else 0."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary, self.cache = vocabulary, {}

    def ids(self, words: list[str]) -> np.ndarray:
        if len(self.cache) > CACHE_WORDS:
            self.cache = {}
        cache, known = self.cache, self.vocabulary
        for word in set(words).difference(cache):
            cache[word] = known[word] if word in known else known.get("\t" + shape(word), 0)
        return np.fromiter(map(cache.__getitem__, words), np.int64, len(words))


def word_vectors(texts: list[list[str]], seed: int = 1) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary (shapes start with a tab) and unit meaning vectors by random indexing."""
    counts = Counter()
    for words in texts:
        counts.update(words)
    common = [w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:VOCABULARY] if n >= LEAST_COUNT]
    kept = set(common)
    shapes = Counter()
    for word, n in counts.items():
        shapes["\t" + shape(word)] += n if word not in kept else 0
    vocabulary = {w: i for i, w in enumerate(["", *common, *sorted(shapes)])}
    rng = np.random.default_rng(seed)
    size = len(vocabulary)
    places = rng.integers(0, DIMENSIONS, (size, NONZERO))
    signs = rng.choice([-1.0, 1.0], (size, NONZERO))
    sums = np.zeros(size * DIMENSIONS)
    words = Words(vocabulary)
    for start in range(0, len(texts), 500):
        # gaps keep documents apart
        ids = np.concatenate([np.r_[words.ids(t), [-1] * NEIGHBOURS] for t in texts[start : start + 500]])
        for step in range(1, NEIGHBOURS + 1):
            a, b = ids[:-step], ids[step:]
            both = (a >= 0) & (b >= 0)
            for x, y in ((a[both], b[both]), (b[both], a[both])):
                flat = (x[:, None] * DIMENSIONS + places[y]).ravel()
                sums += np.bincount(flat, weights=signs[y].ravel(), minlength=len(sums))
    vectors = sums.reshape(size, DIMENSIONS)
    return vocabulary, (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(words: list[str], index: Words, vectors: np.ndarray) -> np.ndarray:
    """The document's vector: mean word vector, share of word pairs that are new, log of the length."""
    n = len(words)
    if not n:
        return np.zeros(DIMENSIONS + 2, np.float32)
    weights = np.bincount(index.ids(words))
    used = np.flatnonzero(weights)
    mean = weights[used] @ vectors[used] / n
    fresh = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return np.r_[mean, fresh, np.log1p(n)].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 2) -> dict[str, np.ndarray]:
    """A network with one hidden layer, fitted by Adam, and its temperature.

    A fifth of the rows is held back to choose the temperature, the factor by
    which the network's log-odds are divided to give honest probabilities.
    """
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    back = rng.random(len(x)) < 0.2
    if back.all() or len(set(y[~back])) < 2 or len(set(y[back])) < 2:
        back[:] = False
    w = {"a": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), "b": np.zeros(HIDDEN), "c": rng.normal(0, HIDDEN**-0.5, HIDDEN), "d": np.zeros(1)}
    slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    inputs, truth = x[~back], y[~back]
    for t in range(1, STEPS + 1):
        hidden = np.tanh(inputs @ w["a"] + w["b"])
        error = (_sigmoid(hidden @ w["c"] + w["d"]) - truth) / max(1, len(truth))
        inner = np.outer(error, w["c"]) * (1 - hidden**2)
        slopes = {"a": inputs.T @ inner + 1e-4 * w["a"], "b": inner.sum(0), "c": hidden.T @ error + 1e-4 * w["c"], "d": error.sum(keepdims=True)}
        for k, g in slopes.items():
            slow[k] += 0.1 * (g - slow[k])
            fast[k] += 0.01 * (g * g - fast[k])
            w[k] -= 0.02 * slow[k] / (1 - 0.9**t) / (np.sqrt(fast[k] / (1 - 0.99**t)) + 1e-8)
    model = {**w, "mean": mean, "scale": scale, "temperature": np.float64(1.0)}
    if back.any():
        odds = _log_odds(model, x[back] * scale + mean)

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(odds / t), 1e-9, 1 - 1e-9)
            return -np.mean(np.where(y[back] == 1, np.log(p), np.log(1 - p)))

        model["temperature"] = np.float64(min(np.geomspace(0.5, 5, 40), key=loss))
    return model


def _log_odds(model: dict, x: np.ndarray) -> np.ndarray:
    hidden = np.tanh((x - model["mean"]) / model["scale"] @ model["a"] + model["b"])
    return (hidden @ model["c"] + model["d"]) / model["temperature"]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text") -> bytes:
    """The model, fitted in one task on at most SAMPLE_DOCS labelled documents.

    Without labelled documents every score is 0.5.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        same: dict[str, str] = {}  # one object per distinct word
        texts = [[same.setdefault(w, w) for w in t.split()] for t in rows["text"]]
        vocabulary, vectors = word_vectors(texts)
        index = Words(vocabulary)
        x = np.stack([pooled(t, index, vectors) for t in texts])
        return pd.DataFrame({"model": [pickle.dumps((vocabulary, vectors, train_network(x, rows["label"].to_numpy())))]})

    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS, text)
    found = sample.groupBy().applyInPandas(run, "model binary").first()
    return bytes(found["model"]) if found else b""


def quality_score(text: Column, model: bytes) -> Column:
    """Probability that a text is good; a null one counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if model:
            vocabulary, vectors, network = pickle.loads(model)
            index = Words(vocabulary)
        for texts in batches:
            if not model:
                yield pd.Series(np.full(len(texts), 0.5))
                continue
            x = np.stack([pooled(t.split(), index, vectors) for t in texts]) if len(texts) else np.zeros((0, DIMENSIONS + 2))
            yield pd.Series(_sigmoid(_log_odds(network, x)))

    return score(whole_text(text))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows that score below ``least``; columns unchanged.

    Null and empty texts are scored like others, an empty table stays empty, and
    repeated rows share their score.
    """
    return docs.where(quality_score(F.col(text), fit(docs, labels, text)) >= least)
