"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a fixed-length
window, each filter keeps its largest response, and a softmax layer turns
these into language probabilities.  The network is trained in numpy on a
bounded sample of labelled windows; a text's probabilities average those of
all its windows, weighted by their bytes.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.stored import class_sample

UNDETERMINED = "und"
WINDOW = 240
WIDTHS = (2, 3, 5)
REACH = max(WIDTHS)
FILTERS = 30
CODE = 6
WINDOWS_PER_LANGUAGE = 3000
MAX_LANGUAGES = 200
CLEAN_SHARE = 0.999
PREDICTED = "lang_pred string, score double"


class Network(NamedTuple):
    """Languages, byte embedding (256, CODE), filters (REACH * CODE, FILTERS) and output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into zero-padded windows: their bytes, and each window's text and length.

    At least ``REACH - 1`` zeros follow each text, so no filter sees two texts.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    windows = (lengths + REACH - 1 + WINDOW - 1) // WINDOW
    starts = np.concatenate([[0], np.cumsum(windows)])
    data = np.zeros(int(starts[-1]) * WINDOW + REACH, np.uint8)
    for text, at in zip(texts, (starts * WINDOW).tolist()):
        data[at:at + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), windows)
    place = (np.arange(int(starts[-1])) - starts[owner]) * WINDOW
    return data, owner, np.clip(lengths[owner] - place, 0, WINDOW)


def responses(net: Network, data: np.ndarray) -> np.ndarray:
    """Each filter's response at each phase: (phases, windows, positions, filters).

    Every ``REACH``-th position starts a row of adjacent embedded bytes, so a
    phase is one matrix product without copying.
    """
    rows = (len(data) - REACH) // REACH
    embedded = net.embedding[data]
    return np.stack([
        (embedded[p:p + rows * REACH].reshape(rows, REACH * CODE) @ net.filters)
        .reshape(-1, WINDOW // REACH, FILTERS) for p in range(REACH)])


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def window_scores(net: Network, data: np.ndarray) -> np.ndarray:
    """Log probabilities of every language for each window."""
    rows = (len(data) - REACH) // REACH
    embedded = net.embedding[data]
    best = np.full((rows * REACH // WINDOW, FILTERS), -np.inf, np.float32)
    for p in range(REACH):
        response = embedded[p:p + rows * REACH].reshape(rows, REACH * CODE) @ net.filters
        np.maximum(best, response.reshape(-1, WINDOW // REACH, FILTERS).max(axis=1), out=best)
    return log_softmax(np.maximum(best + net.bias, 0) @ net.output + net.offset)


def train(texts: list[str], labels: list[str], steps: int = 1500, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> Network | None:
    """Fit the network on labelled texts of up to a window; a third are shortened at random.

    None if there is no labelled text.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    pieces = [t.encode()[:WINDOW - REACH] for t in texts]
    used = np.concatenate([np.tile(np.arange(REACH) < w, (FILTERS // len(WIDTHS), 1)) for w in WIDTHS]).T
    used = np.repeat(used, CODE, axis=0)
    weights = [rng.normal(0, 0.5, (256, CODE)), rng.normal(0, 0.3, (REACH * CODE, FILTERS)) * used,
               np.zeros(FILTERS), rng.normal(0, 0.3, (FILTERS, len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(pieces), batch)
        ends = np.where(rng.random(batch) < 1 / 3, rng.integers(6, WINDOW, batch), WINDOW)
        data, _, _ = layout([pieces[i][:e] for i, e in zip(chosen, ends)])
        grads = _gradients(Network(languages, *weights), data, target[chosen])
        grads[1] *= used
        for w, g, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return Network(languages, *weights)


def _gradients(net: Network, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    n = len(target)
    found = responses(net, data).transpose(1, 0, 2, 3).reshape(n, -1, FILTERS)
    where = found.argmax(axis=1)
    hidden = np.maximum(np.take_along_axis(found, where[:, None], 1)[:, 0] + net.bias, 0)
    error = np.exp(log_softmax(hidden @ net.output + net.offset))
    error[np.arange(n), target] -= 1
    error /= n
    back = (error @ net.output.T) * (hidden > 0)
    phase, row = np.divmod(where, WINDOW // REACH)
    at = np.arange(n)[:, None] * WINDOW + row * REACH + phase
    seen = data[at[..., None] + np.arange(REACH)]
    inputs = net.embedding[seen].reshape(n, FILTERS, REACH * CODE)
    filters = np.einsum("nf,nfk->kf", back, inputs)
    spread = (back[..., None] * net.filters.T).reshape(-1, CODE)
    embedding = np.stack([np.bincount(seen.ravel(), spread[:, c], 256) for c in range(CODE)], 1)
    return [embedding.astype(np.float32), filters, back.sum(0), hidden.T @ error, error.sum(0)]


def strangers(texts: list[str], seed: int = 3) -> list[str]:
    """Texts in no known language, one made from each given one.

    In turn: its letters in random order, encoded bytes, letters of a random
    script, and its letters a-z exchanged.  Texts with few letters a-z become encoded
    bytes instead of the first and last, which would look like their own language.
    """
    rng, out = np.random.default_rng(seed), []
    for i, text in enumerate(texts):
        kind = i % 4
        if kind in (0, 3) and 2 * sum("a" <= c <= "z" for c in text) < len(text):
            kind = 1
        if kind == 0:
            out.append("".join(text[k] for k in rng.permutation(len(text))))
        elif kind == 1:
            out.append(b64encode(rng.bytes(WINDOW * 3 // 4)).decode())
        elif kind == 2:
            script = int(rng.integers(0x100, 0xD000))
            out.append("".join(c if c == " " else chr(script + k) for c, k in zip(text, rng.integers(0, 64, len(text)).tolist())))
        else:
            other = rng.permutation(26) + 97
            out.append(text.translate({97 + k: int(c) for k, c in enumerate(other)}))
    return out


def fit(labelled: DataFrame, windows_per_language: int = WINDOWS_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES, with_strangers: bool = False) -> Network | None:
    """Train on one window each of a bounded sample of (doc_id, text, lang) rows.

    At most about ``windows_per_language`` texts of each of the
    ``max_languages`` most frequent languages reach the driver, as one piece
    of up to a window cut anywhere in the text.  ``with_strangers`` also
    teaches the network to call texts in no known language ``und``.
    """
    size = F.greatest(F.char_length("text") - F.lit(WINDOW // 2), F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", F.lit(29)), size).cast("int") + 1
    rows = (class_sample(labelled.filter(F.length("text") > 0), "lang", "doc_id", windows_per_language, max_languages)
            .select("doc_id", "lang", F.substring("text", start, F.lit(WINDOW)).alias("piece"))
            .orderBy("doc_id").collect())
    texts, languages = [r["piece"] for r in rows], [r["lang"] for r in rows]
    made = strangers(texts[::2]) if with_strangers else []
    return train(texts + made, languages + [UNDETERMINED] * len(made))


def classify(net: Network | None, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if net is None or not texts:
        return names.tolist(), scores
    data, owner, lengths = layout(texts)
    total = np.zeros((len(texts), len(net.languages)))
    step = 256
    for at in range(0, len(owner), step):
        part = data[at * WINDOW:(min(at + step, len(owner))) * WINDOW + REACH]
        weighted = window_scores(net, part) * lengths[at:at + step, None]
        np.add.at(total, owner[at:at + step], weighted)
    sizes = np.maximum(np.bincount(owner, lengths, len(texts)), 1)
    chance = np.exp(log_softmax(total / sizes[:, None]))
    best = chance.argmax(axis=1)
    for i, text in enumerate(texts):
        if text and (text.upper() != text.lower() or any(c.isalpha() for c in text.decode())):
            names[i], scores[i] = net.languages[best[i]], chance[i, best[i]]
    return names.tolist(), scores


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from the whole text.

    Texts that are null or hold no letter get ``und`` with score 0.  Columns
    that already bear these names are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for chunk in arrays.chunks(batch.column("text"), arrays.MODEL_CHUNK_BYTES):
                raw = chunk.data.tobytes()
                found = classify(net, [raw[a:b] for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])])
                names += found[0]
                scores.append(found[1])
            yield arrays.with_arrays(batch, {"lang_pred": pa.array(names, pa.string()),
                                             "score": pa.array(np.concatenate(scores))})

    return docs.mapInArrow(run, arrays.extended(docs.schema, PREDICTED))


def without_strangers(net: Network | None) -> Network | None:
    """The same network when it has to choose a real language."""
    if net is None or UNDETERMINED not in net.languages:
        return net
    real = [i for i, name in enumerate(net.languages) if name != UNDETERMINED]
    return net._replace(languages=[net.languages[i] for i in real], output=net.output[:, real], offset=net.offset[real])


def stranger_cutoff(clean: DataFrame, net: Network | None) -> float:
    """The score from which ``und`` is to be believed, so that ``CLEAN_SHARE`` of the clean documents stay.

    ``clean`` has texts in known languages that the network wasn't trained on.
    """
    doubt = F.when(F.col("lang_pred") == UNDETERMINED, F.col("score")).otherwise(0.0)
    return identify(clean, net).agg(F.percentile_approx(doubt, CLEAN_SHARE, 100_000)).first()[0] or 0.0
