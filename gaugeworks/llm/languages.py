"""Identify the language of texts from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of three and
four bytes), read by a linear softmax layer.  Both layers are trained together by
stochastic gradient descent.  As nothing stands between them but an average, the
trained layers fold into one table of subword scores, so a prediction is a look-up
and a mean.  Confidence is calibrated on texts left out of the training, and a
prediction below the confidence that keeps accepted ones right is marked rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.session import ship_package

BITS = 16
WIDTH = 16
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")  # and number signs such as ½
_SPACED = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_DROPPED = bytes(c for c in range(33, 127) if not chr(c).isalnum())


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # subword, language
    bias: np.ndarray
    scale: float  # calibrates the confidence
    least: float  # confidence below which a prediction is rejected


def subwords(text: str) -> np.ndarray:
    """Hash bins of a text's subwords: letters in lower case, symbols left out."""
    b = np.frombuffer(b" " + text.lower().encode().translate(_SPACED, _DROPPED) + b"  ", np.uint8).astype(np.uint32)
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    grams = np.concatenate([three, three | b[3:] << np.uint32(24)])
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, m[0])) for m in _LETTERS.finditer(text))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 20, rate: float = 1.0, seed: int = 1) -> Model:
    """Fit a model to texts given as (subword bins, counts)."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    left_out, used = np.split(order, [len(order) // 5])
    embeddings = rng.normal(0, 1, (1 << BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    def batch(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bins, column = np.unique(np.concatenate([texts[i][0] for i in rows]), return_inverse=True)
        shares = np.zeros((len(rows), len(bins)), np.float32)
        row = np.repeat(np.arange(len(rows)), [len(texts[i][0]) for i in rows])
        shares[row, column] = np.concatenate([texts[i][1] / texts[i][1].sum() for i in rows])
        return bins, shares

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            bins, shares = batch(rows)
            hidden = shares @ embeddings[bins]
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            down = shares.T @ (error @ layer.T)
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            # A subword's share of a text is tiny, and so is its gradient.
            embeddings[bins] -= step * 100 * down
    scores = embeddings @ layer

    held = left_out if len(left_out) else used
    logits = np.stack([(scores[texts[i][0]] * texts[i][1][:, None]).sum(axis=0) / texts[i][1].sum() + bias for i in held])
    loss = lambda s: -np.log(_softmax(s * logits)[np.arange(len(held)), y[held]] + 1e-12).mean()
    scale = min(np.geomspace(0.1, 10, 41), key=loss)
    sure = _softmax(scale * logits)
    right = (sure.argmax(axis=1) == y[held])[order := np.argsort(-sure.max(axis=1))]
    good = np.flatnonzero(np.cumsum(right) >= 0.99 * np.arange(1, len(right) + 1))
    least = float(sure.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, scores, bias, float(scale), least)


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Train on at most ``per_language`` labelled texts of each language, drawn by a hash of id and text.

    Only subword counts of these texts come to the driver.  Without any labelled
    text that has a letter there is no model.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(docs[lang].isNotNull() & docs[text].rlike(r"\p{L}"))
    labelled = labelled.select(labelled[lang].alias("lang"), labelled[text].alias("text"), F.xxhash64(doc_id, text).alias("key"))
    # Only keys are ranked; the texts of those drawn are read afterwards.
    draw = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    drawn = labelled.select("lang", "key").withColumn("draw", draw).where(F.col("draw") <= per_language).select("lang", "key")
    chosen = labelled.join(F.broadcast(drawn.distinct()), ["lang", "key"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = [np.unique(subwords(t), return_counts=True) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"lang": b.column(0), "bins": [p[0].astype("<u4").tobytes() for p in pairs],
                                              "counts": [p[1].astype("<f4").tobytes() for p in pairs]})

    rows = chosen.select("lang", "text").mapInArrow(count, "lang string, bins binary, counts binary").collect()
    rows.sort()  # the same rows give the same model
    if not rows:
        return None
    return train([(np.frombuffer(r.bins, "<u4"), np.frombuffer(r.counts, "<f4")) for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: Model | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of ``lang``, its ``score`` (0 to 1) and ``rejected`` to each row.

    The whole text is read.  A NULL text, one without a letter, and any text
    without a model is ``und`` with score 0, rejected.  Other columns pass through.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of subwords for each language

    @F.pandas_udf(StructType().add("lang", "string").add("score", "double").add("rejected", "boolean"))
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            rows = []
            for t in batch:
                if m is None or t is None or not has_letter(t):
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                counts = np.bincount(subwords(t))
                bins = np.flatnonzero(counts)
                sure = _softmax(m.scale * (counts[bins] @ m.scores[bins] / counts.sum() + m.bias))
                best = int(sure.argmax())
                rows.append((m.languages[best], float(sure[best]), bool(sure[best] < m.least)))
            yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return docs.withColumn(into, predict(docs[text]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
