"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one linear classifier over hashed character n-grams
learns each bit. A text's language is the codeword with the smallest loss, each bit's loss weighted
by how well its classifier did in training. One wrong classifier is outvoted by the others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 12
TRAIN_ROWS_PER_LANGUAGE = 400
STEPS = 300
MAX_EXHAUSTIVE = 7
AMBIGUOUS_MARGIN = 0.1
UNKNOWN = "und"
_CHARS = 1 << 20

_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords of -1 and 1, and a linear classifier with a weight for each bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages.

    Up to seven languages get the exhaustive code: every way to split them in two, once. More get
    random columns, 15 times the logarithm of their number, with both sides present in each.
    """
    if n <= MAX_EXHAUSTIVE:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random = np.random.Generator(np.random.PCG64(5))
    columns = []
    while len(columns) < 15 * int(np.ceil(np.log2(n))):
        column = random.permutation(np.where(np.arange(n) < n // 2, 1.0, -1.0))
        columns.append(column)
    return np.stack(columns, axis=1)


def text_features(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed one- to three-letter sequences, of length 1; None without a letter.

    Everything but letters reads as one gap. Long texts are counted in pieces.
    """
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), _CHARS):
        codes = np.frombuffer(text[max(0, at - 2):at + _CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_LETTER[codes], codes, 0)
        codes = codes[(codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)]
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        one = codes * np.uint64(0x9E3779B97F4A7C15)
        two = one[:-1] * np.uint64(31) + one[1:]
        three = two[:-1] * np.uint64(31) + one[2:]
        for grams in (one[codes > 0], two, three):
            mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            counts += np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
        if not (codes > 0).any() and not counts.any():
            return None
    norm = np.sqrt(counts.sum())
    return np.sqrt(counts) / norm if norm and any(map(str.isalpha, text)) else None


def fit_language_model(docs: DataFrame, rows_per_language: int = TRAIN_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs(text, lang)``; rows with a null text or language are left out.

    The classifiers are fitted on the driver to at most ``rows_per_language`` distinct texts of each language,
    those whose hashes are smallest, so the choice doesn't depend on ids or on partitions. The hashes are
    ranked first, and only the chosen texts are fetched.
    """
    usable = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("lang", "text", F.xxhash64("text").alias("h")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    last = (usable.select("lang", "h").distinct().withColumn("rank", rank).where(F.col("rank") <= rows_per_language)
            .groupBy("lang").agg(F.max("h").alias("last")))
    chosen = (usable.join(F.broadcast(last), "lang").where("h <= last")  # one row a language
              .groupBy("lang", "h").agg(F.min("text").alias("text")).orderBy("lang", "h").collect())
    languages = sorted({row["lang"] for row in chosen})
    texts, labels = [], []
    for row in chosen:
        if (features := text_features(row["text"])) is not None:
            texts.append(features)
            labels.append(languages.index(row["lang"]))
    words = codewords(len(languages)) if languages else np.zeros((0, 1))
    if not texts:
        return LanguageModel(languages, words, np.zeros((BUCKETS + 1, words.shape[1])), np.ones(words.shape[1]))
    x = np.hstack([np.array(texts), np.ones((len(texts), 1))])
    target = words[labels]
    share = 1 / np.bincount(labels, minlength=len(languages))[labels][:, None]
    weights = np.zeros((x.shape[1], target.shape[1]))
    speed = np.zeros_like(weights)
    for _ in range(STEPS):  # logistic loss, gradient steps with momentum
        slope = -target * share / (1 + np.exp(np.clip(target * (x @ weights), -30, 30)))
        speed = 0.9 * speed - 20.0 * (x.T @ slope / len(languages) + 1e-5 * weights)
        weights = weights + speed
    right = ((x @ weights) * target > 0).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, words, weights, trust / trust.sum())


def decode(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of features: the nearest codeword, its score, and its lead over the next one.

    The loss of a codeword is the weighted mean of its bits' logistic losses. Scores are the losses'
    shares after exponentiation, so they lie between 0 and 1.
    """
    margins = features @ model.weights[:-1] + model.weights[-1]
    losses = np.stack([np.logaddexp(0, -margins * word) @ model.trust for word in model.codewords], axis=1)
    scores = np.exp(4 * (losses.min(axis=1, keepdims=True) - losses))
    scores /= scores.sum(axis=1, keepdims=True)
    order = np.sort(scores, axis=1)
    lead = order[:, -1] - (order[:, -2] if scores.shape[1] > 1 else 0)
    return scores.argmax(axis=1), order[:, -1], lead


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs(doc_id, text)``.

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without a letter, or a model that
    saw no language. ``ambiguous`` flags texts whose two nearest codewords score almost alike.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [text_features(t) if t and model.languages else None for t in part["text"].to_pylist()]
                names, scores, unsure = [UNKNOWN] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
                if known := [k for k, x in enumerate(found) if x is not None]:
                    best, score, lead = decode(model, np.array([found[k] for k in known]))
                    for k, language in zip(known, best):
                        names[k] = model.languages[language]
                    scores[known], unsure[known] = score, lead < AMBIGUOUS_MARGIN
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(names), pa.array(scores), pa.array(unsure)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that stays out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
