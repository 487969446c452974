"""Repetition figures against counting by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

from skiffle.llm.repetition import repetition_verdicts


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {k + d for k in range(len(words) - 2) if places[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    symbols = sum(x in "#*$%&|<>" for x in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_figures(spark):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "a", "a b a b a b", "ß ü #x\n\nß ü #x\n \n", "Same line\nsame line\nSame line"]
    for size in (3, 49, 50, 400, 9_000):
        texts.append("".join(draw.choice(["a", "b", "é", "Zz"]) + draw.choice([" ", "\n", "\t", " $ "]) for _ in range(size)))
        texts.append(" ".join(f"w{draw.randrange(5_000)}" for _ in range(size)))
    sentence = " ".join(f"w{k}" for k in range(60))
    texts += [sentence, "\n".join([sentence] * 4), sentence]
    rows = [(k, text, 1) for k, text in enumerate(texts)]
    found = repetition_verdicts(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row[1:6] + (row["base_failed"],) == by_hand(texts[row["doc_id"]]), texts[row["doc_id"]]
        assert not (row["kept"] and row["base_failed"])
    kept = {row["doc_id"]: row["kept"] for row in found}
    assert kept[len(texts) - 1] and not kept[len(texts) - 2]


def test_long_repeats_are_rejected_where_short_ones_pass(spark):
    fresh = " ".join(f"w{k}" for k in range(500))
    passage = " ".join(f"p{k}" for k in range(150))
    rows = [(1, f"{fresh} {passage}"), (2, f"{passage} {fresh} {passage}")]
    found = repetition_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(x["base_failed"], x["kept"]) for x in sorted(found)] == [(False, True), (False, False)]


def test_empty_table(spark):
    assert repetition_verdicts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
