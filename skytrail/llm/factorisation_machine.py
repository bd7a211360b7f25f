"""Text quality classifier: a factorisation machine over hashed features.

A score adds a weight per feature and, for every pair of features, the inner
product of two short factor vectors. The sum over all pairs needs no loop over
pairs: it is half of (sum of vectors) squared less the sum of squared vectors.
Features are hashed words, statistics of the text's structure, and its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.llm.text import encoded, unused_name

WORD_BITS = 16
N_WORDS = 2**WORD_BITS
# Structure statistics, each in steps of its own: (name, number of steps).
STATISTICS = (
    ("upper", 12), ("symbols", 12), ("marks", 12), ("digits", 12), ("distinct", 12),
    ("adjacent", 12), ("lines", 12), ("word_length", 16), ("length", 24),
)
FIRST = {name: N_WORDS + sum(n for _, n in STATISTICS[:i]) for i, (name, _) in enumerate(STATISTICS)}
N_FEATURES = N_WORDS + sum(n for _, n in STATISTICS)
ASCII_UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
MARKS = b"!?;:\"'()/"


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: words together weigh as much as one statistic."""
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    distinct = set(words)
    measured = {
        "upper": _count(data, ASCII_UPPER) / size,
        "symbols": min(1.0, _count(data, SYMBOLS) / n / 3),
        "marks": min(1.0, _count(data, MARKS) / n / 3),
        "digits": _count(data, DIGITS) / size,
        "distinct": len(distinct) / n,
        "adjacent": sum(map(bytes.__eq__, words, words[1:])) / n,
        "lines": min(1.0, data.count(b"\n") / n),
    }
    steps = dict(STATISTICS)
    found = [FIRST[name] + min(steps[name] - 1, int(value * steps[name])) for name, value in measured.items()]
    found.append(FIRST["word_length"] + min(steps["word_length"] - 1, (size - n) // n))
    found.append(FIRST["length"] + min(steps["length"] - 1, int(log2(size))))
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) & (N_WORDS - 1)
    index = np.concatenate([np.array(found, np.int64), hashed])
    value = np.ones(len(index), np.float32)
    value[len(found):] = 1 / np.sqrt(max(1, len(hashed)))
    return index, value


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature and a factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds of each document; ``starts`` says where its features begin."""
        v = self.factors[index] * value[:, None]
        total = np.add.reduceat(v, starts)
        squares = np.add.reduceat((v * v).sum(1), starts)
        linear = np.add.reduceat(self.weights[index] * value, starts)
        return self.bias + linear + 0.5 * ((total * total).sum(1) - squares)

    def score(self, data: bytes) -> float:
        index, value = features(data)
        margin = self.margins(index, value, np.array([0]))[0]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rank: int = 8,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.1,
    penalty: float = 1e-5,
    seed: int = 42,
) -> FactorisationMachine:
    """Logistic loss by AdaGrad over small batches. Without rows, every score is 0.5."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(
        0.0, np.zeros(N_FEATURES, np.float32), rng.normal(0, 0.02, (N_FEATURES, rank)).astype(np.float32)
    )
    seen = np.full((N_FEATURES, rank + 1), 1e-3, np.float32)
    seen_bias = 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            lengths = np.array([len(rows[i][0]) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            margin = np.clip(model.margins(index, value, starts), -30, 30)
            error = (1 / (1 + np.exp(-margin)) - labels[chosen]).astype(np.float32)
            each = (np.repeat(error, lengths) * value)[:, None]
            v = model.factors[index] * value[:, None]
            others = np.repeat(np.add.reduceat(v, starts), lengths, axis=0) - v
            used, place = np.unique(index, return_inverse=True)
            gradient = np.zeros((len(used), rank + 1), np.float32)
            np.add.at(gradient, place, np.hstack([each * others, each]))
            gradient /= len(chosen)
            gradient[:, :rank] += penalty * model.factors[used]
            seen[used] += gradient * gradient
            step = rate * gradient / np.sqrt(seen[used])
            model.factors[used] -= step[:, :rank]
            model.weights[used] -= step[:, rank]
            seen_bias += float(error.mean()) ** 2
            model.bias -= rate * float(error.mean()) / seen_bias**0.5
    return model


def train(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_rows: int = 8000
) -> FactorisationMachine:
    """Learn ``label`` (0 or 1) from at most ``max_rows`` labelled documents.

    The documents with the smallest hash of their key are taken, so reruns agree.
    Their features are computed where the texts lie; only those reach the driver.
    Rows with a NULL label or key teach nothing.
    """

    @F.arrow_udf("struct<ids: array<int>, weights: array<float>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [features(data) for data in encoded(texts)]
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))])
        return pa.array([{"ids": i.astype(np.int32), "weights": v} for i, v in found], kind)

    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(max_rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select("key", "label", hashed("text").alias("f")).collect()
    rows.sort(key=lambda r: (r.key, r.label, len(r.f.ids), r.f.ids))
    found = [(np.array(r.f.ids, np.int64), np.array(r.f.weights, np.float32)) for r in rows]
    return fit(found, np.array([r.label for r in rows], np.float32))


def score(model: FactorisationMachine, text: Column) -> Column:
    """Probability of label 1 for each text, from 0 to 1; a NULL text counts as empty."""
    parts = (model.bias, model.weights, model.factors)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        machine = FactorisationMachine(*parts)
        return pa.array([machine.score(data) for data in encoded(texts)], pa.float64())

    return scored.asNondeterministic()(text.cast("string"))  # evaluated once, even under a filter


def keep_likely(
    docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns unchanged."""
    name = unused_name(docs, "score")
    return docs.withColumn(name, score(model, F.col(text))).where(F.col(name) >= threshold).drop(name)
