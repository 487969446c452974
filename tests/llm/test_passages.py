"""Repeated passages against a search of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skiffle.llm import passages
from skiffle.llm.passages import minimisers, repeated_passages
from skiffle.llm.words import windows, word_hashes


def by_windows(rows, width):
    """Words inside any run of ``width`` words that another text has too."""
    owners = {}
    split = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    for doc_id, words in split.items():
        for k in range(len(words) - width + 1):
            owners.setdefault(tuple(words[k : k + width]), set()).add(doc_id)
    return {
        doc_id: {k + d for k in range(len(words) - width + 1) if len(owners[tuple(words[k : k + width])]) > 1 for d in range(width)}
        for doc_id, words in split.items()
    }


def test_matches_window_search(spark):
    draw = random.Random(4)
    fresh = iter(range(10**9))
    unique = lambda n: [f"u{next(fresh)}" for _ in range(n)]
    passages = [[f"P{k}x{d}" for d in range(length)] for k, length in enumerate([49, 50, 51, 64, 120, 700])]
    rows = [(1, None), (2, ""), (3, "short text")]
    for number in range(10, 90):
        words = unique(draw.randrange(120))
        for passage in draw.sample(passages, draw.randrange(3)):
            words += passage + unique(draw.randrange(3, 90))
        rows.append((number, " ".join(words)))
    rows.append((90, rows[-1][1].upper()))
    frame = spark.createDataFrame([(a, b, 1) for a, b in [*rows, rows[20]]], "doc_id long, text string, start int").repartition(5)
    found = {r["doc_id"]: {k for p in r["passages"] for k in range(p["start"], p["end"])} for r in repeated_passages(frame).collect()}
    wanted = {doc_id: places for doc_id, places in by_windows(rows, 50).items() if places}
    assert found == wanted


@pytest.fixture
def small_batches(spark):
    """Arrow batches of a few rows, so that copies of a run lie in many of them."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    yield
    spark.conf.set(setting, before)


def test_frequent_passage_over_many_batches(spark, monkeypatch, small_batches):
    """A third of the texts hold one passage, with few different words around it, so runs at its ends agree by chance."""
    monkeypatch.setattr(passages, "HELD_ROWS", 0)
    draw = random.Random(8)
    passage = [f"p{k}" for k in range(58)]
    rows = []
    for number in range(240):
        around = [[draw.choice("abc") if draw.random() < 0.8 else f"u{number}x{k}" for k in range(60)] for _ in range(2)]
        inner = passage if number % 3 == 0 else passage[draw.randrange(12) :] if number % 3 == 1 else passage[: draw.randrange(40, 58)]
        rows.append((number, " ".join(around[0] + inner + around[1])))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: {k for p in r["passages"] for k in range(p["start"], p["end"])} for r in repeated_passages(frame).collect()}
    assert found == {doc_id: places for doc_id, places in by_windows(rows, 50).items() if places}


@pytest.mark.parametrize("held_rows", [50_000, 0])
def test_copies_far_apart_in_sorted_order(spark, monkeypatch, held_rows):
    """Pairs share passages whose last words many others have too, and one text repeats a passage that another has once."""
    monkeypatch.setattr(passages, "HELD_ROWS", held_rows)
    fresh = iter(range(10**9))
    unique = lambda n: [f"u{next(fresh)}" for _ in range(n)]
    texts = []
    for _ in range(6):
        phrase = unique(30)
        passage = unique(30) + phrase
        texts += [unique(20) + passage + unique(20) for _ in range(2)] + [unique(40) + phrase + unique(40) for _ in range(40)]
    passage = unique(60)
    texts += [[word for _ in range(10) for word in passage + unique(5)], unique(9) + passage + unique(9)]
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: {k for p in r["passages"] for k in range(p["start"], p["end"])} for r in repeated_passages(frame).collect()}
    assert found == {doc_id: places for doc_id, places in by_windows(rows, 50).items() if places}


def test_every_stretch_has_a_minimiser():
    hashes = word_hashes(" ".join(f"w{k % 97}" for k in range(2_000)))
    places, found = minimisers(hashes, 50)
    assert np.array_equal(windows(hashes, 8)[places], found)
    assert np.diff(places).max() <= 43 and places[0] < 43 and places[-1] >= 2_000 - 50


def test_groups_are_apart(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(1, text, "a"), (2, text, "b"), (3, text, "b"), (4, text, None)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, host string"), group_col="host")
    assert sorted(r["doc_id"] for r in found.collect()) == [2, 3]
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
