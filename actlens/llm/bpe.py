"""Byte-level BPE encoding and decoding with a pair occurrence index.

A batch's texts are cut into pieces, and each distinct piece is encoded once.
All distinct pieces form one sequence of symbols.  An index maps every
mergeable pair to all its positions there; the merges are applied in
ascending rank, each at all positions of its pair at once, and the pairs that
a merge creates join the index.  A new pair always ranks behind the merge that
made it, so one pass over the ranks is enough.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from actlens.llm import arrays

LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(5)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
PIECES_AT_ONCE = 1 << 19
SLOT_BITS = 20


class Vocabulary(NamedTuple):
    """Byte ids, merges sorted by pair and a hash table of them, and the bytes of every id."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    slots: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_bounds: np.ndarray
    specials: dict[bytes, int]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(spark: SparkSession, folder: str, name: str) -> Vocabulary:
    """Read a byte-level BPE file (JSON) from any folder that Spark reads."""
    return parse_vocabulary(spark.read.text(f"{folder}/{name}", wholetext=True).first()[0])


def parse_vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE file without a normalizer."""
    spec = json.loads(text)
    if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level BPE without a normalizer or an added first space is supported")
    letters, ids = byte_letters(), spec["model"]["vocab"]
    names = {i: bytes(letters[c] for c in name) for name, i in ids.items() if all(c in letters for c in name)}
    specials = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    names |= {i: name for name, i in specials.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int32)
    order = np.argsort(pairs)
    slot, first, count = np.unique(_slot(pairs[order]), return_index=True, return_counts=True)
    slots = np.full(1 << SLOT_BITS, -1, np.int32)
    slots[slot] = np.where(count == 1, first, -2)
    tokens = [names.get(i, b"") for i in range(max(names) + 1)]
    return Vocabulary(
        np.array([ids[c] for c in sorted(letters, key=letters.get)], np.int32), pairs[order], slots, order, merged,
        np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]), specials)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.int64(0x1E3779B97F4A7C15)).view(np.uint64) >> np.uint64(64 - SLOT_BITS)


def find_pairs(vocab: Vocabulary, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs merge, and their places among the vocabulary's sorted pairs."""
    at = vocab.slots[_slot(pairs)]
    crowded = np.flatnonzero(at == -2)
    at[crowded] = np.minimum(np.searchsorted(vocab.pairs, pairs[crowded]), len(vocab.pairs) - 1)
    known = np.flatnonzero(at >= 0)
    known = known[vocab.pairs[at[known]] == pairs[known]]
    return known, at[known]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    codes = np.append(np.arange(0xD800), np.arange(0xE000, 0x110000)).astype(np.uint32)  # without surrogates
    every = codes.tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[codes[run.start():run.end()]] = kind
    # characters that are new to Unicode: the tokenizer library's own tables decide
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.flatnonzero((table == LETTER) | (table == NUMBER)).tolist():
        if unicodedata.category(chr(code)) == "Cn":
            one = [len(split(x + chr(code))) == 1 for x in "a1"]
            table[code] = LETTER if one[0] else NUMBER if one[1] else OTHER
    return table


def piece_starts(chunk: arrays.Chunk, specials: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start in a chunk's bytes, and which of them are special tokens (their id, else -1).

    Pieces are runs of letters, of numbers or of other characters, each with
    one space before it; English contractions; and white space, whose last
    character is a piece of its own if it can't join what follows.
    """
    data, bounds = chunk.data, chunk.bounds
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    raw = data.tobytes()
    codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    kind = character_classes()[codes]
    first = np.zeros(len(codes) + 1, bool)  # a text or a special token starts or ended just before
    first[np.searchsorted(lead, bounds)] = True
    special: dict[int, int] = {}
    for name, token in specials.items():
        at = raw.find(name)
        while at >= 0:
            a, b = np.searchsorted(lead, [at, at + len(name)])
            if not first[a + 1:b].any():
                special[int(a)] = token
                kind[a:b] = SPECIAL
                first[[a, b]] = True
            at = raw.find(name, at + len(name))
    last, first = first[1:], first[:-1]
    space = kind == SPACE
    before = np.concatenate([[OTHER], kind[:-1]])
    after_space = np.concatenate([[False], codes[:-1] == 32]) & ~first
    after = np.concatenate([space[1:], [True]])
    starts = first | np.where(space, (before != SPACE) | ~(after | last), (kind != before) & ~after_space)
    for at in np.flatnonzero(starts & (codes == 39) & ~last).tolist():
        tail = codes[at + 1:at + 3].tolist()
        for ending in CONTRACTIONS:
            end = at + 1 + len(ending)
            if tail[:len(ending)] == list(ending) and not first[at + 1:end].any():
                starts[at + 1:end] = False
                if end < len(codes) and kind[end] == LETTER:
                    starts[end] = True
                break
    found = np.flatnonzero(starts)
    tokens = np.full(len(found), -1, np.int64)
    if special:
        tokens[np.searchsorted(found, list(special))] = list(special.values())
    return lead[found], tokens


def merge_pairs(vocab: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode pieces given by their bytes and bounds: all ids, and their bounds by piece."""
    symbols = vocab.byte_ids[data]
    n = len(symbols)
    following = np.arange(1, n + 1, dtype=np.int32)
    previous = np.arange(-1, n - 1, dtype=np.int32)
    following[bounds[1:] - 1] = n  # pieces don't merge with each other
    previous[bounds[:-1]] = -1
    symbols = np.append(symbols, np.int32(-1))

    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []
    small = np.uint16 if len(vocab.pairs) <= 1 << 16 else np.int64

    def add(left: np.ndarray) -> None:
        """Enter the pairs that start at these positions under their ranks."""
        pairs = symbols[left].astype(np.int64) << 32 | symbols[following[left]]
        known, at = find_pairs(vocab, pairs)
        left, ranks = left[known], vocab.ranks[at]
        if not len(left):
            return
        order = np.argsort(ranks.astype(small), kind="stable")  # a radix sort for 16 bits
        left, ranks = left[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, a, b in zip(ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(left)]):
            if rank not in index:
                index[rank] = []
                heappush(active, rank)
            index[rank].append(left[a:b])

    pair_of = np.empty(len(vocab.pairs), np.int64)
    pair_of[vocab.ranks] = vocab.pairs
    add(np.flatnonzero(following < n).astype(np.int32))
    while active:
        rank = heappop(active)
        lists = index.pop(rank)
        left = lists[0] if len(lists) == 1 else np.concatenate(lists)
        a, b = int(pair_of[rank]) >> 32, int(pair_of[rank]) & 0xFFFFFFFF
        right = following[left]
        valid = (symbols[left] == a) & (symbols[right] == b)
        left, right = left[valid], right[valid]
        if a == b and len(left) > 1:  # in a run of equal symbols, every other pair merges
            left = np.sort(left)
            right = following[left]
            linked = np.append(False, right[:-1] == left[1:])
            place = np.arange(len(left))
            head = np.maximum.accumulate(np.where(linked, 0, place))
            odd = (place - head) % 2 == 0
            left, right = left[odd], right[odd]
        if not len(left):
            continue
        symbols[left] = vocab.merged[rank]
        symbols[right] = -1
        beyond = following[right]
        following[left] = beyond
        inner = beyond < n
        previous[beyond[inner]] = left[inner]
        before = previous[left]
        before = before[before >= 0]
        add(np.concatenate([left[inner], before[symbols[before] != vocab.merged[rank]]]))
    kept = np.flatnonzero(symbols[:-1] >= 0)
    return symbols[kept], np.searchsorted(kept, bounds)


def encode_texts(vocab: Vocabulary, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode whole texts: (first row, last row, their ids, bounds by text) in runs of rows."""
    codes = arrays.byte_codes(lower=False, skip_space=False)
    group: list[tuple] = []
    size = 0
    for chunk in arrays.chunks(texts):
        starts, special = piece_starts(chunk, vocab.specials)
        hashes = np.zeros(0, np.uint64)
        if len(starts):
            up, down = arrays.powers(len(chunk.data))
            hashes = arrays.mix(np.add.reduceat(codes[chunk.data] * up[:len(chunk.data)], starts) * down[starts])
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        special = special if (special >= 0).any() else None
        group.append((chunk, starts.astype(np.int32), special, distinct, first, inverse.astype(np.int32)))
        size += len(first)
        if size > PIECES_AT_ONCE:
            yield from _encode_group(vocab, group)
            group, size = [], 0
    yield from _encode_group(vocab, group)


def _encode_group(vocab: Vocabulary, group: list[tuple]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    if not group:
        return
    pieces, sizes = [], []
    for chunk, starts, _, _, first, _ in group:
        length = np.diff(np.append(starts, len(chunk.data)))[first]
        pieces.append(chunk.data[arrays.ragged(starts[first], length)])
        sizes.append(length)
    lengths = np.concatenate(sizes)
    ends = np.cumsum(lengths)
    known, first, inverse = np.unique(np.concatenate([g[3] for g in group]), return_index=True, return_inverse=True)
    if len(known):
        data = np.concatenate(pieces)[arrays.ragged((ends - lengths)[first], lengths[first])]
        ids, bounds = merge_pairs(vocab, data, np.append(0, np.cumsum(lengths[first])))
    at = 0
    for chunk, starts, special, distinct, _, place in group:
        if not len(starts):
            yield chunk.first, chunk.last, np.zeros(0, np.uint32), np.zeros(len(chunk.bounds), np.int64)
            continue
        piece = inverse[at:at + len(distinct)][place]
        at += len(distinct)
        begin, count = bounds[piece], np.diff(bounds)[piece]
        if special is not None:
            count[special >= 0] = 1
        out = ids[arrays.ragged(begin, count)].astype(np.uint32)
        total = np.append(0, np.cumsum(count))
        if special is not None:
            out[total[:-1][special >= 0]] = special[special >= 0]
        yield chunk.first, chunk.last, out, total[np.searchsorted(starts, chunk.bounds)]


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``ids`` to each row: the whole text's token ids as little-endian unsigned 32-bit integers.

    A null text has no ids.  A special token's string in a text becomes that
    token.  A column that is already called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, bounds in encode_texts(shared.value, batch.column("text")):
                yield arrays.with_arrays(batch.slice(first, last - first), {"ids": arrays.packed(ids, bounds)})

    return docs.mapInArrow(run, arrays.extended(docs.schema, "ids binary"))


def decode_ids(vocab: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes of a sequence of ids; ids outside the vocabulary stand for nothing."""
    ids = ids[ids < len(vocab.token_bounds) - 1].astype(np.int64)
    return vocab.token_bytes[arrays.ragged(vocab.token_bounds[ids], np.diff(vocab.token_bounds)[ids])].tobytes()


def decode(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``decoded`` to each row: the text of its ``ids``, with U+FFFD for bytes that aren't UTF-8.

    Null ids give an empty text.  A column that is already called ``decoded`` is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(shared.value, np.frombuffer(x.as_buffer(), np.uint32) if x.is_valid else np.zeros(0, np.uint32))
                     .decode("utf-8", "replace") for x in batch.column("ids")]
            yield arrays.with_arrays(batch, {"decoded": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, arrays.extended(rows.schema, "decoded string"))
