"""Budgets against a plain recursive split, and the documents taken against the budgets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skiffle.llm.mixing import leaf_budgets, mix_documents

WEIGHTS = {"domain": {"a": 3.0, "b": 1.0, "z": 0.0}, "lang": {"en": 2.0}, "source": {"s1": 5.0, "s3": 0.0}}


def split(budget, children):
    """Give ``children`` (name: weight, supply) their shares; what the short ones leave goes to the others."""
    shares, open_ = {}, dict(children)
    while open_:
        total = sum(w for w, _ in open_.values())
        short = {k: s for k, (w, s) in open_.items() if not total or s <= budget * w / total}
        if not short:
            return shares | {k: budget * w / total for k, (w, _) in open_.items()}
        shares |= short
        budget -= sum(short.values())
        open_ = {k: x for k, x in open_.items() if k not in short}
    return shares


def by_hand(leaves, share, epochs):
    weight = lambda level, name: WEIGHTS[level].get(name, 1.0)
    supply = lambda *path: sum(
        n * epochs for leaf, n in leaves.items()
        if leaf[: len(path)] == path and all(weight(x, y) > 0 for x, y in zip(("domain", "lang", "source"), leaf, strict=True))
    )
    budgets = {(): share * sum(leaves.values())}
    for depth, level in enumerate(("domain", "lang", "source")):
        for path in [x for x in budgets if len(x) == depth]:
            names = {leaf[depth] for leaf in leaves if leaf[:depth] == path}
            shares = split(budgets[path], {x: (weight(level, x), supply(*path, x)) for x in names})
            budgets |= {(*path, x): n for x, n in shares.items()}
    return {x: n for x, n in budgets.items() if len(x) == 3}


@pytest.mark.parametrize(("share", "epochs"), [(0.3, 1), (0.9, 2), (5.0, 2)])
def test_budgets(spark, share, epochs):
    draw = random.Random(3)
    leaves = {(d, g, s): draw.choice([0, 5, 900, 4_000]) for d in "abcz" for g in ("en", "de", "") for s in ("s1", "s2", "s3")}
    frame = spark.createDataFrame([(*x, n, 1) for x, n in leaves.items()], "domain string, lang string, source string, tokens long, rows long")
    found = {tuple(r[:3]): r["budget"] for r in leaf_budgets(frame, WEIGHTS, share, epochs).collect()}
    assert found == pytest.approx(by_hand(leaves, share, epochs))


def test_documents_fill_the_budgets(spark):
    draw = random.Random(5)
    rows = [
        (k, " ".join("w" * draw.randrange(1, 60)), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s2", "s2"]), 0)
        for k in range(9_000)
    ]
    rows += [(9_001, None, "en", "s1", 0), (9_002, "", None, None, 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int").repartition(5)
    run = lambda: mix_documents(docs, F.lit("a"), WEIGHTS, budget_share=0.8, max_epochs=3)
    found = run().collect()
    leaves, taken, times = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, lang, source, _ in rows:
        leaves["a", lang or "", source or ""] += len((text or "").split())
    for r in found:
        taken[r["domain"], r["lang"], r["source"]] += r["n_tokens"]
        times[r["row"]["doc_id"], r["lang"], r["source"]] += 1
        assert list(r["row"].asDict()) == docs.columns
    for leaf, budget in by_hand(leaves, 0.8, 3).items():
        assert budget - 60 < taken[leaf] <= budget + 1e-6
        counts = {times[doc_id, *leaf[1:]] for doc_id, _, lang, source, _ in rows[1:-3] if ("a", lang or "", source) == leaf}
        assert not counts or max(counts) - min(counts) <= 1
    assert sorted(map(str, found)) == sorted(map(str, run().collect()))
    assert mix_documents(docs.where("false"), F.lit("a")).count() == 0
