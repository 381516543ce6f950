"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two words by the runs of three letters that they share,
in order but not always side by side; the wider a run lies, the less it counts.
So ``id.iot`` and ``i-d-i-o-t`` stay close to ``idiot``, as do inflected forms.
Words of labelled texts that speak for toxicity serve as Nystroem landmarks. A
text's features are, for each landmark, its closest word; a linear machine
with squared hinge loss learns from them, and a logistic curve turns its
margin into a score from 0 to 1.

Null and empty texts have no words and get the score of a text without any
sign. With one class of labels or none, every text gets the share of label 1.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import mix

LETTERS = 32
#: Runs of a-z have places of their own; those with other letters are hashed into as many more.
RUNS = 2 * LETTERS**3
#: Widest run that counts, and the weight lost with each place that a run is wide.
SPAN, DECAY = 7, 0.7
#: Longer words are compared in windows of this many letters, half a window apart.
LONGEST = 24
#: Words whose kernel with every landmark is smaller count as unlike them all.
NEAREST = 0.25
#: Punctuation around words that says nothing.
EDGES = string.punctuation
#: Words whose kernel values a worker remembers.
REMEMBERED = 150_000
#: Characters that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Letters set apart by single spaces.
_SPACED = re.compile(r"(?<!\S)(\w) (?=\w(?!\S))")


class ToxicityModel(NamedTuple):
    """Run weights of the landmarks, the machine's weights and the logistic curve."""

    runs: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    shift: float


class _Fold(dict):
    """Latin letters to a-z without marks, other letters to lower case, all else to ``{``."""

    def __missing__(self, point: int) -> str:
        c = chr(point)
        base = unicodedata.normalize("NFKD", c)[0]
        letter = LOOKALIKES.get(base, base).lower()
        if not ("a" <= letter <= "z" and len(letter) == 1):
            letter = c.lower()[0] if base > "\x7f" and unicodedata.category(c)[0] in "LM" else "{"
        self[point] = found = "" if unicodedata.combining(c) else letter
        return found


_FOLD = _Fold({10: "\n"})


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, a-z as 1 to 26 and those of other scripts from 32, and where each word begins and ends."""
    joined = "\n".join(words).translate(_FOLD) + "\n"
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    end = np.flatnonzero(letters == 10)
    return letters.astype(np.int32) - 96, np.r_[0, end[:-1] + 1], end


@lru_cache(maxsize=64)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the runs of three letters in a word, and their weights."""
    runs = [(i, i + a, i + b) for i in range(length) for a, b in combinations(range(1, SPAN), 2) if i + b < length]
    places = np.array(runs, np.int64).reshape(-1, 3)
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return places, (weights / np.sqrt((weights**2).sum()) if len(weights) else weights).astype(np.float32)


def _runs(letters: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs in words of one length, a row a word, and the runs' weights."""
    places, weights = _places(length)
    one, two, three = (letters[:, places[:, k]] for k in range(3))
    runs = (one * LETTERS + two) * LETTERS + three
    if letters.max(initial=0) >= LETTERS:
        mixed = mix((one.astype(np.uint64) << np.uint64(42)) + (two.astype(np.uint64) << np.uint64(21)) + three.astype(np.uint64))
        runs = np.where((one | two | three) >= LETTERS, LETTERS**3 + (mixed % np.uint64(RUNS - LETTERS**3)).astype(np.int64), runs)
    return runs, weights


def landmark_runs(landmarks: list[str]) -> np.ndarray:
    """A row of landmark weights for every run of three letters."""
    table = np.zeros((RUNS, len(landmarks)), np.float32)
    letters, begin, end = _codes(landmarks) if landmarks else (table, (), ())
    for k, (a, b) in enumerate(zip(begin, end)):
        if b - a >= 3:
            runs, weights = _runs(letters[None, a : min(b, a + LONGEST)], min(b - a, LONGEST))
            np.add.at(table[:, k], runs[0], weights)
    return table


def kernel_values(words: list[str], runs: np.ndarray) -> np.ndarray:
    """The kernel of each word with each landmark; ``words`` hold no line feeds."""
    out = np.zeros((len(words), runs.shape[1]), np.float32)
    if not words or not runs.shape[1]:
        return out
    used = runs.any(axis=1)
    letters, begin, end = _codes(words)
    row = np.arange(len(words))
    while len(row):
        length = np.minimum(end - begin, LONGEST)
        for size in range(3, LONGEST + 1):
            own = np.flatnonzero(length == size)
            for at in range(0, len(own), 2000):
                part = own[at : at + 2000]
                found, weights = _runs(letters[begin[part][:, None] + np.arange(size)], size)
                word, place = np.nonzero(used[found])
                if len(word):
                    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
                    value = np.add.reduceat(runs[found[word, place]] * weights[place, None], first)
                    rows = row[part[word[first]]]
                    out[rows] = np.maximum(out[rows], value)
        longer = end - begin > LONGEST
        row, begin, end = row[longer], begin[longer] + LONGEST // 2, end[longer]
    return out


class _Features:
    """Features of texts; remembers the kernel values of words."""

    def __init__(self, runs: np.ndarray):
        self.runs = runs
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.values = np.zeros((1, self.runs.shape[1]), np.float32)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.place) > REMEMBERED:
            self._forget()
        split = [[w.strip(EDGES) for w in _SPACED.sub(r"\1", t.lower()).split()] if t else [] for t in texts]
        place = self.place
        new = list({w for words in split for w in set(words)} - place.keys())
        if new:
            # The many words far from every landmark share one row.
            values = kernel_values(new, self.runs)
            near = values.max(axis=1, initial=0) >= NEAREST
            place.update(zip(new, np.where(near, np.cumsum(near) - 1 + len(self.values), 0).tolist()))
            self.values = np.concatenate([self.values, values[near]])
        out = np.zeros((len(texts), self.runs.shape[1]), np.float32)
        for k, words in enumerate(split):
            if rows := set(map(place.__getitem__, words)):
                out[k] = self.values[list(rows)].max(axis=0)
        return out**2


def text_features(docs: DataFrame, runs: np.ndarray, text_col: str, features_col: str, keep_text: bool = False) -> DataFrame:
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c != features_col or c == text_col])
    fields = [f for f in kept.schema if f.name != features_col and (keep_text or f.name != text_col)] + [T.StructField(features_col, T.ArrayType(T.FloatType()))]
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(shared.value)
        for batch in batches:
            column = batch.column(text_col)
            rows = [r for at in range(0, len(batch), 500) for r in features(column.slice(at, 500).to_pylist())]
            new = pa.array(rows, pa.list_(pa.float32()))
            yield pa.RecordBatch.from_pydict({f.name: new if f.name == features_col else batch.column(f.name) for f in fields})

    return bound_batches(kept).mapInArrow(run, T.StructType(fields))


def fit_machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by Newton steps; both classes weigh the same."""
    x = np.c_[features, np.ones(len(features))].astype(float)
    y = np.where(labels > 0, 1.0, -1.0)
    cost = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    ridge = np.r_[np.full(features.shape[1], penalty), 1e-9]

    def loss(w: np.ndarray) -> float:
        return float((ridge * w * w).sum() + (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum())

    w = np.zeros(x.shape[1])
    for _ in range(50):
        gap = np.maximum(0, 1 - y * (x @ w))
        active = x[gap > 0] * np.sqrt(cost[gap > 0])[:, None]
        slope = 2 * ridge * w - 2 * x.T @ (cost * y * gap)
        move = np.linalg.solve(2 * active.T @ active + 2 * np.diag(ridge), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * move) > loss(w):
            size /= 2
        w = w - size * move
        if np.abs(size * move).max() < 1e-7:
            break
    return w[:-1], float(w[-1])


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The logistic curve of label 1 over the margin, slightly held back."""
    x, y, w = np.c_[margins, np.ones(len(margins))], (labels > 0).astype(float), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2]), x.T @ (p - y) + 1e-2 * w)
        w = w - np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 6000, landmarks: int = 64) -> ToxicityModel:
    """Learn from the texts of at most ``rows`` labels, up to half of them toxic.

    Labels are drawn by the hash of their id, so the texts are only read, never
    shuffled. Landmarks are the words that tell toxic texts apart most surely,
    by the likelihood ratio of their document counts. ``rows * landmarks``
    numbers reach the driver.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return ToxicityModel(np.zeros((RUNS, 0), np.float32), np.zeros(0), 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    order = F.xxhash64(id_col), F.col(id_col)
    chosen = usable.where("label = 1").orderBy(*order).limit(rows // 2).union(usable.where("label = 0").orderBy(*order).limit(rows // 2))
    sample = docs.join(F.broadcast(chosen), id_col).select(F.col(text_col).alias("text"), "label").persist()
    drawn = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ones, zeros = F.lit(float(drawn.get(1, 1))), F.lit(float(drawn.get(0, 1)))
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))).alias("word")).where(F.length("word").between(3, LONGEST))
    seen = words.groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    total = F.col("a") + F.col("b")
    likelihood = F.col("a") * F.log((F.col("a") + 1e-9) / (total * ones / (ones + zeros))) + F.col("b") * F.log((F.col("b") + 1e-9) / (total * zeros / (ones + zeros)))
    telling = seen.where(F.col("a") / ones > 2 * F.col("b") / zeros).orderBy(likelihood.desc(), "word").limit(landmarks)
    runs = landmark_runs([r["word"] for r in telling.select("word").collect()])
    drawn_rows = text_features(sample, runs, "text", "features").collect()
    sample.unpersist()
    features = np.array([r["features"] for r in drawn_rows], np.float64).reshape(len(drawn_rows), -1)
    labels = np.array([r["label"] for r in drawn_rows])
    # Nystroem: features of a machine with this kernel are the values times the landmarks' inverse root.
    own = np.zeros((runs.shape[1], runs.shape[1]))
    if runs.shape[1]:
        own = (runs.T @ runs).astype(float) ** 2
    value, vector = np.linalg.eigh(own) if len(own) else (np.zeros(0), own)
    root = (vector / np.sqrt(np.maximum(value, 1e-2))) @ vector.T if len(own) else own
    weights, offset = fit_machine(features @ root, labels)
    weights = root @ weights
    slope, shift = fit_curve(features @ weights + offset, labels)
    # The sample holds more toxic texts than the whole.
    shift += float(np.log(share / (1 - share)) - np.log(max(1, labels.sum()) / max(1, (1 - labels).sum())))
    return ToxicityModel(runs, weights, offset, slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """Add a score from 0 to 1 for every whole text; the text goes unless ``keep_text``."""
    features = "__toxicity_features"
    found = text_features(docs.drop(score_col) if score_col != text_col else docs, model.runs, text_col, features, keep_text)
    margin = F.lit(model.offset)
    for k, weight in enumerate(model.weights.tolist()):
        margin = margin + F.col(features)[k].cast("double") * weight
    return found.withColumn(score_col, 1 / (1 + F.exp(-(margin * model.slope + model.shift)))).drop(features)
