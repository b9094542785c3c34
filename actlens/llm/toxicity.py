"""Toxicity by multiple-instance learning.

Only whole documents carry labels.  Every sentence gets a chance of being
toxic from its words, and a document is toxic unless all its sentences are
clean (noisy-or), so training on documents teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.stored import class_sample

TABLE_BITS = 20
PREFIXES = (3, 4, 5, 6)
DOCUMENTS_PER_LABEL = 2500
ENDS = arrays.byte_set(b".!?\n")
WIDE_ENDS = [c.encode() for c in "。！？．｡"]
LETTERS = arrays.byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
# first bytes of characters of three and more bytes, as in scripts without spaces; 0xE2 starts punctuation and symbols
WIDE = arrays.byte_set(bytes(b for b in range(0xE0, 0xF5) if b != 0xE2))
WIDE_BYTES = 3


class Model(NamedTuple):
    """A weight per hashed word feature, and a sentence's base score."""

    weights: np.ndarray
    base: float


class Sentences(NamedTuple):
    """Features of a chunk's words (words, features), first word of each sentence, sentences by text."""

    features: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


def sentences(chunk: arrays.Chunk) -> Sentences:
    """Cut texts into sentences and hash every word and its beginnings.

    Words are runs of letters; A-Z count as lower case.  Chinese, Japanese or
    Thai has no spaces, so there a word starts at every character, and its
    beginnings are the next one to four characters.
    """
    data, bounds = chunk.data, chunk.bounds
    letter, stop, wide = LETTERS[data], ENDS[data], WIDE[data]
    if wide.any():
        for mark in WIDE_ENDS:
            at = np.flatnonzero(data[:-2] == mark[0])
            at = at[(data[at + 1] == mark[1]) & (data[at + 2] == mark[2])]
            stop[at] = True
            letter[at] = letter[at + 1] = letter[at + 2] = False
    edge = np.append(True, ~letter[:-1])[:len(data)]
    edge[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero((edge | wide) & letter)
    if not len(starts):
        return Sentences(np.zeros((0, len(PREFIXES) + 1), np.int32), starts, np.zeros(len(bounds), np.int64), starts)
    up, down = arrays.powers(len(data))
    codes = arrays.byte_codes(lower=True)
    total = np.append(np.uint64(0), np.cumsum(np.where(letter, codes[data], 0) * up[:len(data)], dtype=np.uint64))
    stops = np.flatnonzero(np.append(~letter, True) | np.append(edge, True))
    ends = stops[np.searchsorted(stops, starts, "right")]
    features = np.empty((len(starts), len(PREFIXES) + 1), np.int32)
    for i, size in enumerate((0, *PREFIXES)):
        reach = np.where(wide[starts], WIDE_BYTES * i, size)
        until = np.minimum(starts + reach, ends) if size else ends
        h = (total[until] - total[starts]) * down[starts] + np.uint64(size)
        features[:, i] = arrays.mix(h) >> np.uint64(64 - TABLE_BITS)
    sentence = np.append(0, np.cumsum(stop))[starts]
    text = np.searchsorted(starts, bounds)
    new = np.append(True, sentence[1:] != sentence[:-1])
    new[text[:-1][text[:-1] < len(starts)]] = True
    first = np.flatnonzero(new)
    return Sentences(features, first, np.searchsorted(first, text), starts[first])


def sentence_scores(model: Model, found: Sentences) -> np.ndarray:
    """Each sentence's log-odds of being toxic."""
    if not len(found.starts):
        return np.zeros(0)
    return np.add.reduceat(model.weights[found.features].sum(axis=1), found.starts) + model.base


def noisy_or(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The chance that at least one of each text's sentences is toxic."""
    total = np.append(0, np.cumsum(np.logaddexp(0, scores)))
    return -np.expm1(-np.maximum(np.diff(total[bounds]), 0))


def telling_features(seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that toxic documents hold more often than chance explains.

    ``seen`` has each document's distinct features, with the document's number
    above the feature's bits.  The likelihood ratio has to be so high that
    about one feature of all would reach it by chance.
    """
    feature, marked = seen & (1 << TABLE_BITS) - 1, toxic[seen >> TABLE_BITS] == 1
    both = np.bincount(feature, minlength=1 << TABLE_BITS)
    bad = np.bincount(feature[marked], minlength=1 << TABLE_BITS)
    rate = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda n, expected: np.where(n > 0, n * np.log(n / expected), 0.0)
        ratio = part(bad, both * rate) + part(both - bad, both * (1 - rate))
    telling = (bad > both * rate) & (ratio > np.log(max(np.count_nonzero(both), 2)))
    telling[0] = False  # the place of all other features
    return np.flatnonzero(telling)


def train(texts: list[str], toxic: np.ndarray, share: float, steps: int = 120, rate: float = 0.1,
          decay: float = 2e-4) -> Model | None:
    """Fit the word weights to labelled documents by gradient descent on the noisy-or likelihood.

    ``share`` is the share of toxic documents in the corpus: the sample's
    labels are weighted to it.  Only features that tell toxic documents from
    others get a weight, see ``telling_features``.  None without both labels.
    """
    if not texts or toxic.min() == toxic.max():
        return None
    features, starts, bounds, words, seen = [], [], [0], 0, []
    for chunk in arrays.chunks(pa.array(texts, pa.string()), arrays.MODEL_CHUNK_BYTES):
        found = sentences(chunk)
        features.append(found.features)
        starts.append(found.starts + words)
        text = np.repeat(np.arange(chunk.first, chunk.last), np.diff(np.append(found.starts, len(found.features))[found.bounds]))
        seen.append(np.unique(text[:, None].astype(np.int64) << TABLE_BITS | found.features))
        bounds.extend((found.bounds[1:] + bounds[-1]).tolist())
        words += len(found.features)
    features, starts, bounds = np.concatenate(features), np.concatenate(starts), np.array(bounds)
    known = np.append(0, telling_features(np.concatenate(seen), toxic))
    place = np.zeros(1 << TABLE_BITS, np.int32)
    place[known] = np.arange(len(known))
    # each distinct word is weighed once per step
    _, one, word = np.unique(features[:, 0].astype(np.int64) << TABLE_BITS | features[:, -1],
                             return_index=True, return_inverse=True)
    features = place[features[one]]  # 0 stands for all other features
    sentence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, words)))
    weights, base = np.zeros(len(known)), -6.0
    m, v = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    importance = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    importance /= importance.sum()
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[features].sum(axis=1)[word], len(starts)) + base
        clean = np.append(0, np.cumsum(np.logaddexp(0, z)))
        clean = np.maximum(np.diff(clean[bounds]), 1e-9)
        slope = importance * np.where(toxic == 1, -1 / np.expm1(np.minimum(clean, 500)), 1.0)
        grad = np.repeat(slope, np.diff(bounds)) * np.exp(-np.logaddexp(0, -z))
        each = np.bincount(word, grad[sentence], len(features))
        g = np.append(sum(np.bincount(features[:, i], each, len(known)) for i in range(features.shape[1])), grad.sum())
        g[:-1] += decay * weights / len(PREFIXES)
        g[0] = 0
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        weights -= move[:-1]
        base -= move[-1]
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[known] = weights
    return Model(table, float(base))


def fit(docs: DataFrame, labels: DataFrame, documents_per_label: int = DOCUMENTS_PER_LABEL) -> Model | None:
    """Train on a bounded sample of labelled documents, about ``documents_per_label`` of each label."""
    labelled = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    share = labelled.agg(F.avg("toxic")).first()[0]
    chosen = class_sample(labelled, "toxic", "doc_id", documents_per_label, 2)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample's size
            .select("doc_id", "toxic", "text").orderBy("doc_id").collect())
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows]), share)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, the chance that the whole text is toxic, and its most offending sentence.

    ``worst_start`` is the byte where that sentence's first word starts and
    ``worst_score`` its own chance; both are null, and ``score`` is 0, for a
    text without words.  Columns that already bear these names are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            start, worst = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            for chunk in arrays.chunks(batch.column("text"), arrays.MODEL_CHUNK_BYTES):
                found = sentences(chunk)
                if model is None or not len(found.starts):
                    continue
                z = sentence_scores(model, found)
                scores[chunk.first:chunk.last] = noisy_or(z, found.bounds)
                full = np.flatnonzero(np.diff(found.bounds))
                text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
                best = np.lexsort((-np.arange(len(z)), z, text))[found.bounds[1:][full] - 1]
                start[chunk.first + full] = found.places[best] - chunk.bounds[full]
                worst[chunk.first + full] = np.exp(-np.logaddexp(0, -z[best]))
            none = start < 0
            yield arrays.with_arrays(batch, {"score": pa.array(scores), "worst_start": pa.array(start, mask=none),
                                             "worst_score": pa.array(worst, mask=none)})

    return docs.mapInArrow(run, arrays.extended(docs.schema, "score double, worst_start long, worst_score double"))
