"""Licence notices against the Dice coefficient worked out in Python."""

from __future__ import annotations

import random
import re
import textwrap

from skiffle.llm.licences import NOTICES, find_licences


def pairs(text):
    words = re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[0-9]+", "0", text.lower()))
    return set(zip(words, words[1:], strict=False))


def parts_of(text):
    paragraphs = re.split(r"\*/|\n[ \t\r*#/;%!|-]*(?=\n)", text)
    found = text.split("\n") + paragraphs
    for paragraph in paragraphs:
        sentences = re.split(r"(?<=[.!?:])[\t-\r ]+", paragraph)
        found += sentences + [f"{a} {b}" for a, b in zip(sentences, sentences[1:], strict=False)]
    return found


def by_hand(doc_id, text):
    """Each part of the text against every notice, without any pruning."""
    best = {}
    for part in {frozenset(pairs(x)) for x in parts_of(text or "")}:
        scores = {(licence, notice): 2 * len(part & pairs(notice)) / (len(part) + len(pairs(notice))) for licence, notice in NOTICES}
        for (licence, notice), dice in scores.items():
            if dice >= 0.8 and dice == max(scores.values()):
                score, which = best.get(licence, (0, set()))
                best[licence] = max(score, dice), which | {notice}
    return [(doc_id, licence, round(score, 9), len(which)) for licence, (score, which) in best.items()]


def licences_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licences(docs, spark.createDataFrame(NOTICES, "licence string, notice string")).collect()
    return [{r["licence"] for r in found if r["doc_id"] == k} for k in range(len(texts))]


def test_notices_amid_other_text(spark):
    notice = {}
    for licence, text in NOTICES:
        notice[licence] = max(notice.get(licence, ""), text, key=len)
    wrapped = "\n * ".join(textwrap.wrap(notice["MIT"], 70))
    hashed = "\n# ".join(textwrap.wrap(notice["AGPL"], 60))
    texts = [
        f"/*\n * Copyright (c) 2021 Foo Bar\n *\n * {wrapped}\n *\n * The above notice stays.\n */\npackage foo;\nclass Bar {{}}",
        "Copyright 2021 Foo Bar. Released under the MIT License.",
        f"#!/bin/sh\n#\n# {hashed}\n#\nset -e",
        "A long line of prose comes first. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License. More prose follows, and it goes on for a while.",
        "The driver showed a license at the border. Permission was granted, and the software was released under pressure.",
    ]
    assert licences_in(spark, texts) == [{"MIT"}, {"MIT"}, {"AGPL"}, {"CC BY-NC"}, set()]


def test_every_notice_grants_its_own_licence(spark):
    assert licences_in(spark, [f"First words. {notice} Last words." for _, notice in NOTICES]) == [{licence} for licence, _ in NOTICES]


def test_notices(spark):
    draw = random.Random(8)
    rows = [(1, None, "x"), (2, "", "x"), (3, "released UNDER the mit-license", "x"), (4, "MIT", "x"), (None, NOTICES[0][1], "x")]
    for doc_id in range(10, 150):
        words = draw.choice(NOTICES)[1].split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = draw.choice(["other", "3.1", "the"])
        notice = draw.choice([" ", "\n"]).join(words)
        rows.append((doc_id, f"Some text under the sun.\n\n{notice}\n \nMore text.\n{draw.choice(NOTICES)[1]}", "x"))
    rows.append(rows[20])
    notices = spark.createDataFrame(NOTICES, "licence string, notice string")
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string, licence string"), notices).collect()
    wanted = {x for doc_id, text, _ in rows for x in by_hand(doc_id, text)}
    assert sorted(((a, b, round(c, 9), d) for a, b, c, d in found), key=str) == sorted(wanted, key=str)
    assert find_licences(spark.createDataFrame([], "doc_id long, text string"), notices).count() == 0
