"""Decontamination against a search of every window, written out in Python."""

from __future__ import annotations

import random
import re

import pytest

from skiffle.llm.decontamination import contamination, decontaminate

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(9)
    vocabulary = ["alpha", "Beta", "É", "é", "42", "naïve", "word", "x"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "-", "@"]) for _ in range(n))
    items = [(k, text(draw.choice([12, 10, 25]))) for k in range(12)] + [(20, "only three words"), (21, None), (22, "?!"), (22, "?!")]
    items += [items[0], (30, items[0][1]), (100, "Zürich 7"), (None, "nobody owns this")]
    docs = [(1, None), (2, ""), (3, " - "), (4, "see: only THREE -- words"), (5, "nobody owns this"), (6, "in zürich 7 we")]
    for doc_id in range(10, 90):
        docs.append((doc_id, text(draw.randrange(30)) + draw.choice(["", (draw.choice(items)[1] or "").upper()]) + " " + text(draw.randrange(30))))
    docs += [(10, "another row"), (None, items[1][1]), docs[-1], (91, items[2][1] * 2_000)]
    return docs, items


def by_hand(text, items):
    words = WORDS.findall(lower(text))
    hit, owners = set(), set()
    for item_id, item in items:
        other = WORDS.findall(lower(item))
        width = min(10, len(other))
        windows = {tuple(other[k : k + width]) for k in range(len(other) - width + 1)} if other else set()
        for k in range(len(words) - width + 1):
            if tuple(words[k : k + width]) in windows:
                hit.update(range(k + 1, k + width + 1))
                owners.add(item_id)
    return len(words), len(hit), sorted(str(x) for x in owners if x is not None), sorted(hit), bool(hit)


def frames(spark, docs, items):
    named = spark.createDataFrame([(a, b, "x", 1) for a, b in docs], "doc_id long, text string, key string, width int")
    return named, spark.createDataFrame(items, "item_id long, text string")


def test_hits(spark, tables):
    docs, items = tables
    found = contamination(*frames(spark, docs, items)).collect()
    wanted = [(doc_id, *by_hand(text, items)) for doc_id, text in docs]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_removal(spark, tables):
    docs, items = tables
    named, benchmark = frames(spark, docs, items)
    clean = sorted(((a, b) for a, b in docs if not by_hand(b, items)[-1]), key=str)
    kept = decontaminate(named, benchmark)
    assert kept.columns == named.columns
    assert sorted(((r[0], r[1]) for r in kept.collect()), key=str) == clean
    cut = decontaminate(named, benchmark, remove="spans").collect()
    assert len(cut) == len(docs)
    texts = {r["doc_id"]: r["text"] for r in cut}
    assert texts[4] == "see: " and texts[6] == "in we" and texts[1] is None


def test_no_items_and_no_documents(spark, tables):
    docs, items = tables
    named, benchmark = frames(spark, docs, items)
    assert contamination(named, benchmark.where("false")).where("contaminated").count() == 0
    assert contamination(named.where("false"), benchmark).count() == 0
