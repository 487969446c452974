"""Near-duplicate components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skiffle.llm import near_duplicates as nd
from skiffle.llm.words import word_hashes

SCHEMA = "doc_id long, text string, component_id string, id long"


def brute_force(rows, width, percent):
    sets = {}
    for number, (doc_id, text, *_) in enumerate(rows):
        words = (text or "").encode().lower().split()
        count = max(1, len(words) - width + 1)
        sets[number] = {tuple(words[k : k + width]) for k in range(count)} if words else set()
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                joined = group[a] | group[b]
                for k in joined:
                    group[k] = joined
    ids = [row[0] for row in rows]
    return sorted((ids[k], len(sets[k]), min(ids[x] for x in group[k])) for k in sets)


def result(spark, rows, width, percent):
    frame = spark.createDataFrame([(a, b, "x", 1) for a, b, *_ in rows], SCHEMA)
    return sorted(tuple(x)[:3] for x in nd.near_duplicate_components(frame, width, percent).collect())


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_matches_brute_force(spark, width, percent):
    """Copies with few and many changes, around the threshold, of texts of all sizes."""
    draw = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One"), (905, "one two three"), (906, "a b c")]
    shared = draw.choices(vocabulary, k=60)
    for base in range(30):
        words = draw.choices(vocabulary, k=draw.choice([5, 9, 14, 40, 90, 200, 700]))
        words += shared * (base % 3 == 0)
        for copy in range(draw.choice([1, 2, 6, 14])):
            changed = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 25))):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            rows.append((len(rows) * 7 % 500 + 1000 * copy, " ".join(changed)))
    rows.append(rows[40])
    assert result(spark, rows, width, percent) == brute_force(rows, width, percent)


def test_candidates_split_into_blocks_give_the_same_links(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(80)]
    rows = []
    for number in range(60):
        changed = list(words)
        for _ in range(draw.randint(0, 4)):
            changed[draw.randrange(80)] = f"x{draw.randrange(99)}"
        rows.append((number, " ".join(changed)))
    whole = result(spark, rows, 4, 85)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    assert whole == result(spark, rows, 4, 85) == brute_force(rows, 4, 85)


def test_empty_table(spark):
    assert result(spark, [], 4, 85) == []


def test_word_numbers_do_not_depend_on_place_or_piece():
    words = ["Ab", "ab", "cé", "x" * 70_000, "cÉ"] * 3_000
    found = word_hashes(" \n".join(words[:5]) + "\r" + "\t".join(words[5:200] + words[:3]))
    assert len(found) == 203
    assert len(np.unique(found)) == 4
    assert found[0] == found[1] == found[5] == found[200]
