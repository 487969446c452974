"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skiffle.llm import collocations as co
from skiffle.llm import transducers as tr

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCHEMA = "lang string, text string, word string, n int"


def plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(zip(*[found[k:] for k in range(size)]))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        listed = []
        for p, a in phrases.items():
            if 100 * around[p] < 80 * a:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_matches_a_plain_count(spark, monkeypatch, small):
    if small:  # many ranges that cut through phrases, many automata for each, and a filter that lets rare words through
        for name, value in {"SEQUENCES_HELD": 700, "RANGE_SEQUENCES": 60, "WORDS_HELD": 50, "TEXT_BYTES": 3_000, "FILTER_BITS": 64, "COMMON_SHARE": 20}.items():
            monkeypatch.setattr(co, name, value)
    draw = random.Random(4)
    vocabulary = ["The", "of", "é", "É", "new", "york", "a-b", "\x00", "0"] + [f"w{k}" for k in range(60)]
    fixed = ["in spite of the", "new york city", "à la carte", "of the"]
    rows = [(None, None), ("de", ""), ("de", " \t\n"), ("xx", "one"), ("en", "Zz " * 900), ("de", "zz zz. zz\tzz")]
    for _ in range(500):
        words = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "en", "en", "de", None, "de e"]), "".join(w + draw.choice([" ", " ", " ", "\t", ", ", "\n", "\r"]) for w in words)))
    rows += rows[-30:]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, co.collocations(frame, least=8, top=60).collect())) == plain(rows, 8, 60)


def test_nothing_frequent(spark):
    assert co.collocations(spark.createDataFrame([("en", "one two", "x", 1)], SCHEMA)).count() == 0
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automata_keep_sequences_and_add_up():
    draw = np.random.default_rng(1)
    parts = [tr.summed(draw.integers(0, 4, (4, 500)).astype(np.uint64), np.ones(500, np.int64)) for _ in range(5)]
    for words, counts in parts:
        read, weights = tr.sequences(*tr.build(words, counts))
        assert (read == words).all() and (weights == counts).all()
    words, counts = tr.union([tr.build(*part) for part in parts], held=600)
    want = Counter()
    for part, n in parts:
        for column, k in zip(part.T.tolist(), n.tolist()):
            want[tuple(column)] += k
    assert dict(zip(map(tuple, words.T.tolist()), counts.tolist())) == want
    assert list(map(tuple, words.T.tolist())) == sorted(want)


def test_scores_beyond_64_bits(spark):
    zero, a = 0, 9_000_000_000_000_000
    phrases = spark.createDataFrame([(1, 2, zero, zero, a)], "w1 long, w2 long, w3 long, w4 long, n long")
    words = spark.createDataFrame([(1, a + 1), (2, a)], "code long, n long")
    assert co.scored_phrases(phrases, words, 2 * a).first().score == 2_000_000 * a // (2 * a + 1)
