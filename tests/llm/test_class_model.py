"""The class model: exact base figures, and better predictions on held-out text than word frequencies give."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skiffle.llm.class_model import _blocks, _tokens, _unpacked, best_class, score_documents


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def rows():
    """Sentences that follow a grammar of four word classes, and odd rows."""
    draw = random.Random(6)
    kinds = [[f"{kind}{k}" for k in range(40)] for kind in ("the", "small", "dog", "runs")]
    made = []
    for doc_id in range(900):
        words = [draw.choice(kinds[k % 4]) for k in range(draw.randrange(10, 80))]
        made.append((doc_id, " ".join([*words, f"Rare{doc_id}", f"rare{doc_id // 2}"])))
    return [*made, (2000, None), (2001, ""), (5, "a second row of 5"), (None, "no id"), *[made[3]] * 3]


def test_scores(spark, rows):
    frame = spark.createDataFrame([(a, b, 0.5) for a, b in rows], "doc_id long, text string, score double").repartition(6)
    found = score_documents(frame, held_out()).collect()
    held = {a: a is not None and zlib.crc32(str(a).encode()) % 7 == 2 for a, _ in rows}
    counts = Counter(t for a, b in rows if not held[a] for t in tokens(b))
    total = sum(counts.values())
    wanted = []
    for a, b in rows:
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(b))
        wanted.append((str(a), held[a], len(tokens(b)), sum(counts[t] > 0 for t in tokens(b)), total, round(base, 6)))
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 6)) for r in found) == sorted(wanted)
    unseen = [r for r in found if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen)
    assert gain > 0.4, "four classes in turn save log10(4) = 0.6 a word"
    assert all(r["score"] < 0 for r in found)


def test_rare_words_have_the_class_of_words_in_their_place(spark, rows):
    draw = random.Random(8)
    kinds = ("the", "small", "dog", "runs")
    made = [(a, b, False) for a, b in rows]
    for k in range(6):  # too few times to be a frequent word
        for kind in ("dog", "runs"):
            words = [f"{x}{draw.randrange(40)}" for x in kinds]
            made.append((k, " ".join(f"{kind}seldom" if x.startswith(kind) else x for x in words), False))
    made += [(-1, "the3 small3 dogseldom runs3", True), (-2, "the3 small3 runsseldom runs3", True)]
    found = score_documents(spark.createDataFrame(made, "doc_id long, text string, held boolean"), F.col("held")).where("held_out")
    right, wrong = (r["score"] for r in found.orderBy(F.desc("doc_id")).collect())
    assert right > wrong + 1


def test_best_class_is_that_of_the_highest_likelihood():
    draw = np.random.default_rng(0)
    counts = draw.poisson(3, (9, 9))
    classes = np.array([0, 1, 2, 0, 1, 2, 0, 3, 4])

    def likelihood(own):
        deal = np.eye(5)[own]
        pairs = deal.T @ counts @ deal
        entropy = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return entropy(pairs) - entropy(pairs.sum(0)) - entropy(pairs.sum(1))

    deal = np.eye(5)[classes]
    for word in range(7):
        options = [likelihood(np.where(np.arange(9) == word, k, classes)) for k in range(3)]
        found = best_class(deal.T @ counts @ deal, classes[word], counts[word] @ deal, counts[:, word] @ deal, counts[word, word], 3)
        assert found == int(np.argmax(options))


def test_no_rows_and_no_training_rows(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), held_out()).count() == 0
    row = score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)


def test_blocks_hold_their_tokens_in_little_space():
    """With more than 65,536 distinct words, of which a few make up most of the text."""
    draw = np.random.default_rng(1)
    words = np.concatenate([np.arange(70_000), draw.geometric(0.05, 250_000)])
    texts = pa.array([" ".join(map(str, x)) for x in np.array_split(draw.permutation(words), 40)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([False] * 40), texts], ["doc_id", "held_out", "text"])
    (block,) = _blocks([batch])
    tokens, lengths = _tokens(texts)
    packed = block.column("places")[0].as_py()
    assert len(packed) < 2 * len(tokens)
    assert block.column("lengths")[0].as_py() == lengths.tolist()
    known = block.column("words")[0].values.to_numpy().view(np.uint64)
    assert np.array_equal(known[_unpacked(packed, len(tokens))], tokens)
