"""Document quality from a small convolutional network over bytes, in numpy.

Each filter looks at a few neighbouring bytes. A text is read in chunks that
overlap by the filters' width and cover all of it; every filter keeps its
strongest response per chunk. The mean and the maximum of these over the chunks
give one probability, so that a long text is judged like a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from orderlake.llm.tables import labelled_sample, text_buffer, with_text_columns

CHUNK_BYTES = 512
_WIDTH = 4
_FILTERS = 16
# Chunks whose responses are held at once.
_BATCH = 128


@dataclass
class QualityModel:
    """Filters (place, byte, filter), and the weights and bias that combine their responses."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float


def _responses(text: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each chunk's strongest response per filter, and where in the text it starts."""
    count = max(-(-len(text) // CHUNK_BYTES), 1)
    padded = np.zeros(count * CHUNK_BYTES + _WIDTH - 1, np.uint8)
    padded[: len(text)] = text
    strongest, places = [], []
    for first in range(0, count, _BATCH):
        begin, end = first * CHUNK_BYTES, min(first + _BATCH, count) * CHUNK_BYTES
        total = filters[0][padded[begin:end]]
        for place in range(1, _WIDTH):
            total += filters[place][padded[begin + place : end + place]]
        chunks = total.reshape(-1, CHUNK_BYTES, _FILTERS)
        at = chunks.argmax(axis=1)
        strongest.append(np.take_along_axis(chunks, at[:, None], axis=1)[:, 0])
        places.append(at + begin + CHUNK_BYTES * np.arange(len(at))[:, None])
    return np.maximum(np.concatenate(strongest), 0), np.concatenate(places)


def _probability(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train_quality(
    docs: DataFrame, labels: DataFrame, rows: int = 3000, max_chars: int = 20_000, epochs: int = 6, seed: int = 7
) -> QualityModel:
    """Learn ``labels`` (doc_id, quality) from up to ``rows`` documents of at most ``max_chars`` characters."""
    sample = labelled_sample(docs, labels, "quality", rows, max_chars).orderBy("doc_id").toPandas()
    data, offsets = text_buffer(pa.array(sample["text"], pa.string()))
    truth = sample["label"].to_numpy(np.float64)
    draw = np.random.default_rng(seed)
    filters = draw.normal(0, 0.3, (_WIDTH, 256, _FILTERS)).astype(np.float32)
    weights = draw.normal(0, 0.3, 2 * _FILTERS).astype(np.float32)
    share = (truth.sum() + 1) / (len(truth) + 2)
    bias = np.array([np.log(share / (1 - share))], np.float32)
    values = [filters, weights, bias]
    slow, fast = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    epochs = max(epochs, -(-1000 * 16 // max(len(truth), 1))) if len(truth) >= 16 else 0
    for _ in range(epochs):
        for rows_of_step in np.array_split(draw.permutation(len(truth)), max(len(truth) // 16, 1)):
            slopes = [np.zeros_like(v) for v in values]
            for i in rows_of_step:
                text = data[offsets[i] : offsets[i + 1]]
                strong, places = _responses(text, filters)
                top = strong.argmax(axis=0)
                pooled = np.concatenate([strong.mean(axis=0), strong.max(axis=0)])
                error = (_probability(pooled @ weights + bias[0]) - truth[i]) / len(rows_of_step)
                slopes[1] += error * pooled
                slopes[2] += error
                back = np.repeat(error * weights[None, :_FILTERS] / len(strong), len(strong), axis=0)
                back[top, np.arange(_FILTERS)] += error * weights[_FILTERS:]
                back *= strong > 0
                padded = np.append(text, np.zeros(CHUNK_BYTES + _WIDTH, np.uint8))
                for place in range(_WIDTH):
                    np.add.at(slopes[0][place], (padded[places + place], np.arange(_FILTERS)[None]), back)
            step += 1
            for value, slope, m, v in zip(values, slopes, slow, fast):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    if epochs == 0:
        weights[:] = 0
    return QualityModel(filters, weights, float(bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.

    A null text is scored as an empty one. With fewer than 16 labelled texts
    to learn from, every text gets their share of good ones.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffer(texts)
        pooled = np.zeros((len(texts), 2 * _FILTERS))
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            strong, _ = _responses(data[start:end], model.filters)
            pooled[i] = np.concatenate([strong.mean(axis=0), strong.max(axis=0)])
        return [pa.array(_probability(pooled @ model.weights + model.bias))]

    return with_text_columns(docs, compute, [StructField("score", DoubleType())], keep)
