"""Supervised subword embeddings for judging text quality.

A document is the average of learned vectors of its hashed n-grams: words, pairs of adjacent
words, and character n-grams of each word with its ends marked. A softmax over that average
gives the probability of each class. Vectors and output weights are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled documents.

At scoring time every n-gram's effect on the result is one number (its vector times the
output weights), so the model that travels to the tasks is a single table of ``BUCKETS``
numbers whatever the corpus, and a word's characters are hashed once per task.

Null and empty texts have no n-grams and score the share of positive labels in training.
Labels other than 0 and 1 and unlabelled documents are not used for training. Without any
usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
DIMENSIONS = 16
CHAR_NGRAMS = (2, 3)
BLANKS = 20  # n-grams without effect that every document has: short texts say little
CACHED_WORDS = 150_000
TRAINING_WORDS = 100_000  # words kept at once while training, on the driver


class WordGrams(dict):
    """Maps a word to its place in ``codes`` (hash of the whole word), ``sizes`` (number of its
    n-grams: the word itself and its characters') and ``grams``: their buckets, or with
    ``weights`` their summed weight."""

    def __init__(self, weights: list[float] | None = None):
        super().__init__()
        self.weights = weights
        self.codes: list[int] = []
        self.sizes: list[int] = []
        self.grams: list = []

    def __missing__(self, word: bytes) -> int:
        marked = b"<" + word + b">"
        n = len(marked)
        code = crc32(word)
        grams = [code % BUCKETS]
        for k in CHAR_NGRAMS:
            grams += [crc32(marked[i : i + k]) % BUCKETS for i in range(n - k + 1)]
        at = len(self.codes)
        self[word] = at
        self.codes.append(code)
        self.sizes.append(len(grams))
        self.grams.append(np.array(grams, np.int32) if self.weights is None else sum(map(self.weights.__getitem__, grams)))
        return at

    def forget(self) -> None:
        self.clear()
        for held in (self.codes, self.sizes, self.grams):
            held.clear()


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Buckets of adjacent words. A word and itself give the same pair whatever the word."""
    first, second = codes[:-1], codes[1:]
    return np.where(first == second, 0, (first * 1_000_003 + second) % BUCKETS)


@dataclass
class QualityModel:
    """The effect of each hashed n-gram on the positive class, and a constant."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterator[str | None], words: WordGrams) -> list[float]:
        out = []
        for text in texts:
            if len(words) > CACHED_WORDS:
                words.forget()
            tokens = (text or "").encode().split()
            if not tokens:
                out.append(self.bias)
                continue
            places = list(map(words.__getitem__, tokens))
            total = sum(map(words.grams.__getitem__, places))
            size = sum(map(words.sizes.__getitem__, places)) + BLANKS
            pairs = _pairs(np.fromiter(map(words.codes.__getitem__, places), np.int64, len(places)))
            out.append((total + self.weights[pairs].sum()) / (size + len(pairs)) + self.bias)
        return (1 / (1 + np.exp(-np.clip(out, -500, 500)))).tolist()


def train(texts: list[str | None], labels: list[int], epochs: int = 8, rate: float = 4.0, seed: int = 0) -> QualityModel:
    """Fit vectors and output weights by stochastic gradient descent on the log loss."""
    if not labels:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    share = np.clip(np.mean(labels), 0.01, 0.99)
    bias = np.log([1 - share, share])  # what a document without n-grams gets
    words, docs = WordGrams(), []
    for text in texts:
        if len(words) > TRAINING_WORDS:
            words.forget()
        places = [words[w] for w in (text or "").encode().split()]
        if places:
            codes = np.array([words.codes[p] for p in places], np.int64)
            found = np.concatenate([words.grams[p] for p in places] + [_pairs(codes)])
            grams, counts = np.unique(found, return_counts=True)
            docs.append((grams.astype(np.int32), (counts / (counts.sum() + BLANKS)).astype(np.float32)))
        else:
            docs.append(None)
    steps = epochs * len(docs)
    for step, i in enumerate(np.concatenate([rng.permutation(len(docs)) for _ in range(epochs)])):
        if docs[i] is None:
            continue
        grams, share_of = docs[i]
        mean = share_of @ vectors[grams]
        raw = mean @ output + bias
        error = np.exp(raw - raw.max())
        error /= error.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        back = output @ error.astype(np.float32)
        output -= now * np.outer(mean, error).astype(np.float32)
        vectors[grams] -= now * np.outer(share_of, back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 3000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on at most ``max_training_rows`` labelled documents, chosen by a hash of their id.

    The sample of labels is drawn first. It is bounded by ``max_training_rows``, so it can be
    broadcast and the texts of all other documents stay where they are.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    sample = (
        usable.groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"))
        .limit(max_training_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(sample), "_id")
        .orderBy(F.xxhash64("_id"))  # the same order, and so the same model, every time
        .limit(max_training_rows)
        .select("_text", "_label")
        .collect()
    )
    return train([r["_text"] for r in rows], [r["_label"] for r in rows])


def quality_scores(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function giving the probability of the positive class for a text column."""

    @F.arrow_udf("double")
    def fn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordGrams(model.weights.tolist())
        for batch in batches:
            yield pa.array(model.scores(batch.to_pylist(), words), pa.float64())

    return fn
