"""Language identification with a string kernel.

Two passages are alike when they contain the same short runs of letters. The
kernel counts the runs of one, two and three bytes that both contain, each
length normalised by itself (a blended spectrum of presence, not frequency).
Ridge regression in the space spanned by a few hundred landmark passages
(Nyström approximation) then separates each language from all others. The
kernel is linear in presence vectors, so landmarks and weights fold into one
matrix and scoring is a matrix product per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from orderlake.llm.tables import sample_of_each, text_buffer, with_text_columns

UNDETERMINED = "und"
# Presence says little once a passage is long enough to hold every run, so texts are read in passages.
PASSAGE_BYTES = 4096
_BATCH = 256

# Letters share a code with their capitals; every other ASCII byte is a gap.
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)
_CODES = 155


@dataclass
class LanguageModel:
    """Languages, the runs known for each length, and a weight per run and language."""

    languages: list[str]
    runs: list[np.ndarray]
    weights: np.ndarray


def _run_codes(passage: np.ndarray) -> list[np.ndarray]:
    """Codes of all runs of one, two and three bytes."""
    one = _CODE[passage]
    two = one[:-1] * _CODES + one[1:]
    return [one, two, two[:-1] * _CODES + one[2:]]


def _presence(passages: list[np.ndarray], runs: list[np.ndarray]) -> np.ndarray:
    """One row per passage: which known runs it holds, each length scaled to norm one."""
    rows = np.zeros((len(passages), sum(map(len, runs))), np.float32)
    held = np.zeros(_CODES**3, np.float32)
    for row, passage in zip(rows, passages):
        at = 0
        for codes, known in zip(_run_codes(passage), runs):
            held[codes] = 1
            part = row[at : at + len(known)]
            part[:] = held[known]
            held[codes] = 0
            part /= max(np.sqrt(part.sum()), 1)
            at += len(known)
    return rows


def _passages(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """All texts cut into passages, and the text each passage belongs to."""
    data, offsets = text_buffer(texts)
    cuts = [(text, start, min(start + PASSAGE_BYTES, end))
            for text, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:]))
            for start in range(begin, end, PASSAGE_BYTES)]
    return [data[start:end] for _, start, end in cuts], np.array([text for text, _, _ in cuts], np.int64)


def train_languages(
    docs: DataFrame, rows: int = 2000, max_chars: int = 20_000, landmarks: int = 300, ridge: float = 0.1
) -> LanguageModel:
    """Learn every language of ``docs`` (doc_id, text, lang) from about ``rows`` of them, up to ``max_chars`` characters each."""
    sample = sample_of_each(docs, docs, "lang", rows, max_chars).orderBy("doc_id").toPandas()
    languages = sorted(set(sample["label"]))
    passages, owner = _passages(pa.array(sample["text"], pa.string()))
    if not passages:
        return LanguageModel([], [np.zeros(0, np.int64)] * 3, np.zeros((0, 0), np.float32))
    truth = np.searchsorted(languages, sample["label"].to_numpy(str))[owner]
    # Landmarks take turns among the languages, so that rare ones have theirs.
    turn = np.zeros(len(truth), np.int64)
    for language in range(len(languages)):
        own = truth == language
        turn[own] = np.arange(own.sum())
    chosen = [passages[i] for i in np.argsort(turn, kind="stable")[:landmarks]]
    runs = [np.unique(np.concatenate(codes)) for codes in zip(*map(_run_codes, chosen))]
    marks = _presence(chosen, runs)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    to_space = marks.T @ (vectors[:, large] / np.sqrt(values[large]))
    space = np.concatenate([_presence(passages[i : i + _BATCH], runs) @ to_space for i in range(0, len(passages), _BATCH)])
    wanted = np.eye(len(languages))[truth]
    solved = np.linalg.solve(space.T @ space + ridge * np.eye(space.shape[1]), space.T @ wanted)
    return LanguageModel(languages, runs, (to_space @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` between 0 and 1.

    Every passage of a text votes by its length. A null text, or one without
    any letter, is ``und`` with score 0, and so is every text if the model
    learned no language.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        passages, owner = _passages(texts)
        votes = np.zeros((len(texts), max(len(model.languages), 1)))
        for start in range(0, len(passages) if model.languages else 0, _BATCH):
            part = passages[start : start + _BATCH]
            np.add.at(votes, owner[start : start + _BATCH],
                      _presence(part, model.runs) @ model.weights * np.array([[len(passage)] for passage in part]))
        votes = np.maximum(votes, 0)
        best = votes.argmax(axis=1)
        score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)
        names = np.array(model.languages or [UNDETERMINED], object)[best]
        return [pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))]

    scored = with_text_columns(docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))), compute,
                               [StructField("lang_pred", StringType()), StructField("score", DoubleType())],
                               keep and [*keep, "_letters"])
    return (scored.withColumn("lang_pred", F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(F.col("_letters"), F.col("score")).otherwise(0.0)).drop("_letters"))
