"""Toxic spans from a linear-chain conditional random field.

Labels exist for whole documents only, so tokens are labelled first: the fewest
words, or beginnings of words, that explain which documents are toxic mark the
toxic tokens in them. The field is then trained
on these token sequences. Marginals from the forward-backward pass mark the
offending words of a text and add up to its score.
"""

from __future__ import annotations

import heapq
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from math import comb, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import WORD, labelled_sample, whole_text

# Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 8_000
# Chance, over the sample, of a word occurring in so many toxic documents by luck.
LUCK = 2e-4
# Share of the most frequent chosen feature's documents that makes another one frequent.
ALSO = 0.15
# Clean documents for each toxic one among those that the field is trained on.
CLEAN_SHARE = 3
# Beginnings of a word that are features besides the word itself.
PREFIXES = (4, 5, 6, 7, 8)
# Tokens of one sequence; longer texts are a row of sequences.
WINDOW = 64
STEPS = 40
# Marginals below this do not add to a document's score; from the second on a word is marked.
FAINT, MARKED = 0.1, 0.5
SURE_SCORE = 0.7
# Words remembered by a task between documents.
CACHE_WORDS = 500_000

_ASCII_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[str]:
    """The lower-case word without marks around it, and its beginnings (ending in ``*``)."""
    core = _EDGES.sub("", word.lower())
    return [core, *(core[:n] + "*" for n in PREFIXES if len(core) >= n)] if core else []


def one_of_each(texts: list[list[str]]) -> list[int]:
    """Positions of the texts without near copies: those whose four longest
    runs of three words an earlier text has as its longest, too."""
    seen: dict[tuple, int] = {}
    for i, words in enumerate(texts):
        runs = {" ".join(run) for run in zip(words, words[1:], words[2:])} or {" ".join(words)}
        seen.setdefault(tuple(heapq.nlargest(4, runs, key=lambda run: (len(run), run))), i)
    return sorted(seen.values())


def suspicious(found: list[set[str]], toxic: np.ndarray) -> set[str]:
    """The fewest features that tell toxic documents from clean ones.

    The feature that covers most toxic documents, and hardly any clean one, comes
    first; documents it covers no longer speak for other features. It ends when
    the rest could be a matter of luck. Features that only occur beside those
    chosen are added if they are about as frequent.
    """
    clean = Counter(f for words, label in zip(found, toxic) if not label for f in words)
    left = [words for words, label in zip(found, toxic) if label]
    counts = Counter(f for words in left for f in words)
    every = counts.copy()
    share, chosen = max(len(left) / max(1, len(found)), 1e-9), set()

    def beyond_luck(feature: str, n: int) -> bool:
        return log(comb(n + clean[feature], n)) + n * log(share) < log(LUCK)

    while counts:
        telling = ((n - 20 * clean[f], len(f), f) for f, n in counts.items() if n > 20 * clean[f])
        _, _, best = max(telling, default=(0, 0, None))
        if best is None:
            break
        if not beyond_luck(best, counts[best]):
            break
        chosen.add(best)
        for words in left:
            if best in words:
                counts.subtract(words)
        left = [words for words in left if best not in words]
        counts = +counts
    frequent = ALSO * max((every[f] for f in chosen), default=0)
    return chosen | {f for f, n in every.items() if n > max(frequent, 20 * clean[f]) and beyond_luck(f, n)}


def windows(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Place of each token in a matrix of sequences, where texts start on new rows; its rows."""
    rows = -(-lengths // WINDOW)
    starts = (np.cumsum(rows) - rows) * WINDOW
    total = int(lengths.sum())
    within = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts, lengths) + within, int(rows.sum())


def forward_backward(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of "toxic" for each token, from the tokens up to it and from those after it.

    ``odds`` holds the tokens' own log-odds, a sequence a row; ``moves[i, j]`` the
    weight of state j following state i.
    """
    (stay, enter), (leave, remain) = np.exp(moves)
    before, after = np.empty_like(odds), np.zeros_like(odds)
    before[:, 0] = odds[:, 0]
    for t in range(1, odds.shape[1]):
        x = np.exp(np.minimum(before[:, t - 1], 50))
        before[:, t] = odds[:, t] + np.log((enter + remain * x) / (stay + leave * x))
    for t in range(odds.shape[1] - 2, -1, -1):
        x = np.exp(np.minimum(odds[:, t + 1] + after[:, t + 1], 50))
        after[:, t] = np.log((leave + remain * x) / (stay + enter * x))
    return before, after


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[list[str]], toxic: np.ndarray) -> dict:
    """Feature weights, bias and transition weights of the field."""
    known_features: dict[str, list[str]] = {}
    sets = [{f for w in set(t) for f in known_features.setdefault(w, features(w))} for t in texts]
    kept = one_of_each(texts)
    bad = suspicious([sets[i] for i in kept], toxic[kept])
    # all toxic texts and a few times as many clean ones teach the field
    kept = [i for i in kept if toxic[i]] + [i for i in kept if not toxic[i]][: CLEAN_SHARE * max(1, int(toxic[kept].sum()))]
    texts, toxic = [texts[i] for i in kept], toxic[kept]
    vocabulary: dict[str, int] = {}
    ids = [np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in t), np.int64, len(t)) for t in texts]
    held = [known_features[w] for w in vocabulary]
    marked = np.array([any(f in bad for f in found) for found in held] + [False])

    counts = Counter(f for found in held for f in found)
    known = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 3 or f in bad))}
    pairs = np.array([(w, known[f]) for w, found in enumerate(held) for f in found if f in known], np.int64).reshape(-1, 2)

    lengths = np.array([len(x) for x in ids], np.int64)
    place, rows = windows(lengths)
    words = np.full(max(1, rows) * WINDOW, len(held))  # the last number fills rows up
    truth = np.zeros(len(words))
    if len(place):
        words[place] = np.concatenate(ids)
        truth[place] = marked[words[place]] & np.repeat(toxic.astype(bool), lengths)
    real = (words < len(held)).reshape(-1, WINDOW)
    words, truth = words.reshape(-1, WINDOW), truth.reshape(-1, WINDOW)
    seen = np.zeros((2, 2))
    for i, j in ((0, 1), (1, 0), (1, 1)):
        seen[i, j] = ((truth[:, :-1] == i) & (truth[:, 1:] == j) & real[:, 1:]).sum()

    weights, bias, moves = np.zeros(len(known)), np.array([-4.0]), np.zeros((2, 2))
    state = [weights, bias, moves]
    slow, fast = [np.zeros_like(v) for v in state], [np.zeros_like(v) for v in state]
    for step in range(1, STEPS + 1):
        own = np.bincount(pairs[:, 0], weights=weights[pairs[:, 1]], minlength=len(held) + 1) + bias
        own[-1] = -30.0
        odds = own[words]
        before, after = forward_backward(odds, moves)
        error = np.where(real, _sigmoid(before + after) - truth, 0)
        by_word = np.bincount(words.ravel(), weights=error.ravel(), minlength=len(held) + 1)
        slopes = [np.bincount(pairs[:, 1], weights=by_word[pairs[:, 0]], minlength=len(known)) + 0.01 * weights, error.sum(keepdims=True)[0]]
        # expected transitions between each token and the next
        left, right = before[:, :-1], (odds + after)[:, 1:]
        joint = np.stack([np.zeros_like(left) + moves[0, 0], moves[0, 1] + right, moves[1, 0] + left, moves[1, 1] + left + right])
        joint = np.exp(joint - joint.max(0))
        expected = np.where(real[:, 1:], joint / joint.sum(0), 0).sum((1, 2)).reshape(2, 2)
        change = expected - seen + 0.1 * moves
        change[0, 0] = 0.0  # the others are relative to it
        slopes.append(change)
        for k, g in enumerate(slopes):
            slow[k] += 0.1 * (g - slow[k])
            fast[k] += 0.01 * (g * g - fast[k])
            state[k] -= 0.3 * slow[k] / (1 - 0.9**step) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
    kept = {f: float(weights[i]) for f, i in known.items() if abs(weights[i]) > 0.05}
    return {"weights": kept, "bias": float(bias[0]), "moves": moves}


def in_mixed_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by a hash of ``doc_id``, so that the first clean texts come from all sources, not from the lowest ids."""
    places = pd.util.hash_array(rows["doc_id"].to_numpy())
    return rows.assign(place=places).sort_values(["place", "doc_id"]).drop(columns="place")


def fit(docs: DataFrame, labels: DataFrame, text: str = "text") -> bytes:
    """The model, fitted in one task on at most SAMPLE_DOCS labelled documents; empty without any."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = in_mixed_order(rows)
        same: dict[str, str] = {}  # one object per distinct word
        texts = [[same.setdefault(w, w) for w in _ASCII_SPACE.split(t)] for t in rows["text"]]
        return pd.DataFrame({"model": [pickle.dumps(train(texts, rows["label"].to_numpy()))]})

    found = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS, text).groupBy().applyInPandas(run, "model binary").first()
    return bytes(found["model"]) if found else b""


def marginals(texts: list[list[str]], model: dict, cache: dict[str, float]) -> np.ndarray:
    """Probability of "toxic" for every word of the texts, one text after the other."""
    weights, bias, own = model["weights"], model["bias"], []
    for words in texts:
        if len(cache) > CACHE_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = bias + sum(weights.get(f, 0.0) for f in features(word))
        own.append(np.fromiter(map(cache.__getitem__, words), np.float64, len(words)))
    place, rows = windows(np.array([len(x) for x in own], np.int64))
    if not rows:
        return np.zeros(0)
    odds = np.full(rows * WINDOW, -30.0)
    odds[place] = np.concatenate(own)
    before, after = forward_backward(odds.reshape(-1, WINDOW), model["moves"])
    return _sigmoid((before + after).ravel()[place])


def spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of marked words."""
    found: list[tuple[int, int]] = []
    last = -2
    for i, word in enumerate(re.finditer(WORD, text)):
        if toxic[i]:
            start = found.pop()[0] if last == i - 1 else word.start()
            found.append((start, word.end()))
            last = i
    return found


def score_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and the toxic spans of every row.

    ``span_starts`` and ``span_ends`` are code points, the end exclusive;
    neighbouring marked words form one span. The score is the chance that at
    least one word is toxic. Null and empty texts have no words and score 0; without a
    model every score is 0. Repeated rows and null ids are scored like others;
    other columns are ignored.
    """
    rows = docs.select("doc_id", whole_text(text).alias("text"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        field = pickle.loads(model) if model else {"weights": {}, "bias": -30.0, "moves": np.zeros((2, 2))}
        cache: dict[str, float] = {}
        for whole in frames:
            for at in range(0, len(whole), 1_000):
                frame = whole.iloc[at : at + 1_000]
                texts = [_ASCII_SPACE.split(t) for t in frame["text"]]
                texts = [[w for w in t if w] for t in texts]
                chance = marginals(texts, field, cache)
                ends = np.cumsum([len(t) for t in texts])
                scores, marks = [], []
                for value, words, end in zip(frame["text"], texts, ends):
                    own = chance[end - len(words) : end]
                    clear = own[own >= FAINT]
                    scores.append(1 - np.prod(1 - clear) if len(clear) else own.max(initial=0.0))
                    marks.append(spans(value, own >= MARKED) if (own >= MARKED).any() else [])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"], "score": scores,
                    "span_starts": [[a for a, _ in m] for m in marks], "span_ends": [[b for _, b in m] for m in marks],
                })

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, score double, span_starts array<int>, span_ends array<int>")
