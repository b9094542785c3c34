"""Repeated word sequences against a brute-force search (all texts are made up)."""

import random

import pytest

from actlens.llm import periods


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = max(end, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def collapsed(words):
    gone = {i for start, q, length in runs_of(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(11)
    out = [[], ["one"], ["x"] * 5, ["x"] * 6, ["x"] * 3000, "a b a b a b a b".split(), "a b a b a b a".split()]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(0, 6)):
            letters = rng.choice(["ab", "abcdefghijk"])
            unit = [rng.choice(letters) for _ in range(rng.randint(1, rng.choice([3, 10, 50])))]
            words += (unit * 9)[:rng.randint(1, 9 * len(unit))]
        out.append(words)
    return out


@pytest.mark.parametrize("tile", [periods.TILE_WORDS, 8])
def test_runs_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(periods, "TILE_WORDS", tile)
    samples = texts()
    rows = [(i, gap.join(w)) for i, (w, gap) in enumerate(zip(samples, [" ", "\n", " \t "] * len(samples)))]
    rows += [(None, None), (None, "z " * 9), (3, "z " * 9)]  # ids don't matter
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, Runs string")
    out = periods.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "runs", "collapsed"]
    found = {(r["doc_id"], r["text"]): (list(map(tuple, r["runs"])), r["collapsed"]) for r in out.collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words = (text or "").split()
        assert found[doc_id, text] == (runs_of(words), collapsed(words))


def test_an_empty_table(spark):
    assert periods.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_text(spark):
    words = [str(i) for i in range(200_000)]
    words[50_000:170_000] = words[50_000:80_000] * 4
    row = periods.collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(50_000, 30_000, 120_000)]
    assert row["collapsed"].split() == words[:80_000] + words[170_000:]
