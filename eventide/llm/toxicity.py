"""Toxic texts by a linear classifier over character n-grams.

Each n-gram counts once per text and is scaled by its naive Bayes log-count
ratio: how much likelier it is in a toxic text than in another.  A logistic
regression then weights the scaled features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the character n-grams.
ORDERS = (4, 6, 8)
#: N-grams are told apart by a hash of this many bits.
HASH_BITS = 20
#: Characters taken from a text at a time, so that memory doesn't follow its length.
SLICE = 1_000_000
#: Labelled rows that training reads at most; they are drawn by a hash of their id.
TRAINING_ROWS = 8_000
#: N-grams in fewer training texts, or nearly as common in both classes, have no weight.
MIN_TEXTS, MIN_RATIO = 5, 2.0

_slot = np.zeros(1 << HASH_BITS, dtype=np.int32)


def ngrams(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of one text, in lower case with a space at
    either end; null counts as empty."""
    text, found = f" {(text or '').lower()} ", []
    for top in range(0, len(text), SLICE):
        part = text[top:top + SLICE + max(ORDERS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4")
        hashed = []
        for n in ORDERS:
            size = len(chars) - n + 1
            if size > 0:
                mix = np.full(size, n, dtype=np.uint32)
                for j in range(n):
                    mix *= np.uint32(0x01000193)
                    mix ^= chars[j:size + j]
                hashed.append((mix * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS))
        if hashed:
            marks = np.concatenate(hashed)
            order = np.arange(len(marks), dtype=np.int32)
            _slot[marks] = order  # of equal n-grams the last one stays
            found.append(marks[_slot[marks] == order])
    if len(found) > 1:
        return np.unique(np.concatenate(found))
    return found[0] if found else np.zeros(0, dtype=np.uint32)


def train(texts: Iterable[str | None], toxic: np.ndarray, passes: int = 12,
          rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """(weights by hashed n-gram, intercept) from texts and their 0/1 labels.

    With one class only, the weights are zero and the intercept gives its share."""
    texts, toxic = list(texts), np.asarray(toxic, dtype=bool)
    weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    bias = math.log((toxic.sum() + 0.01) / ((~toxic).sum() + 0.01)) if len(toxic) else -5.0
    if toxic.all() or not toxic.any():
        return weights, bias
    seen = np.zeros((2, 1 << HASH_BITS))
    for text, label in zip(texts, toxic):
        seen[int(label), ngrams(text)] += 1
    ratio = np.log((seen[1] + 1) / (toxic.sum() + 2)
                   / ((seen[0] + 1) / ((~toxic).sum() + 2))).astype(np.float32)
    ratio[(np.abs(ratio) < MIN_RATIO) | (seen.sum(axis=0) < min(MIN_TEXTS, toxic.sum()))] = 0
    rows = [marks[ratio[marks] != 0] for marks in map(ngrams, texts)]
    # Adagrad: each weight has a step of its own
    steps, bias_step, order = np.full(len(weights), 1e-3, np.float32), 1e-3, np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            marks = rows[i]
            scaled = ratio[marks]
            error = _sigmoid(float(weights[marks] @ scaled) + bias) - toxic[i]
            slope = error * scaled + decay * weights[marks]
            steps[marks] += slope * slope
            weights[marks] -= rate * slope / np.sqrt(steps[marks])
            bias_step += error * error
            bias -= rate * error / math.sqrt(bias_step)
    return weights * ratio, bias


def _sigmoid(value: float) -> float:
    return 1 / (1 + math.exp(-max(-40.0, min(40.0, value))))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
        max_rows: int = TRAINING_ROWS, id_column: str = "doc_id", text: str = "text",
        label: str = "toxic") -> tuple[np.ndarray, float]:
    """Train on the rows of ``docs`` that ``labels`` marks with 0 or 1.

    ``usable`` is a condition on the id that keeps rows out of training.  At
    most ``max_rows`` labelled rows are read, drawn by a hash of the id; they
    are trained on in one task, and the model of fixed size (4 MB) comes to
    the driver.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")) \
        .where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    if usable is not None:
        known = known.join(labels.where(usable).select(F.col(id_column).alias("id")).distinct(),
                           "id", "left_semi")
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")) \
        .join(F.broadcast(known), "id").dropDuplicates(["id"])

    def one_model(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        weights, bias = train(rows["text"], rows["toxic"].to_numpy())
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    model = sample.groupBy(F.lit(0).alias("all")) \
        .applyInPandas(one_model, "weights binary, bias double").first()
    if model is None:
        return train([], np.zeros(0))
    return np.frombuffer(model.weights, dtype=np.float32), model.bias


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                  name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic.

    The whole text is read.  Null and empty texts have no n-grams and get the
    model's base rate; equal texts get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for texts in batches:
            yield pa.array([_sigmoid(float(weights[ngrams(t.as_py())].sum(dtype=np.float64)) + bias)
                            for t in texts], pa.float64())

    return docs.withColumn(name, toxicity(F.col(text)))
