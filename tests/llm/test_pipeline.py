"""The pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    draw = random.Random(12)
    text = lambda n: " ".join(f"w{draw.randrange(5_000)}" for _ in range(n))
    leaked, copied = text(30), text(300)
    rows = [(k, text(200), draw.choice(["en", "de"]), f"src{k % 4}", 7) for k in range(60)]
    rows += [(100, None, None, None, None), (101, "short", "en", "src1", 5), (102, "again and " * 90, "en", "src1", 5)]
    rows += [(110, copied, "en", "src0", 1), (111, copied + " x", "en", "src1", 1), (111, copied + " x", "en", "src1", 1), (None, copied, "en", "src2", 1)]
    rows += [(120, text(90) + " " + leaked + " " + text(50), "en", "src1", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append(sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in docs.collect()))
    kept = list(range(60))
    assert seen[0] == [-1, *kept, 110, 111, 111, 120]
    assert seen[1] == [*kept, 110, 120]
    assert seen[2] == [*kept, 110]
    assert set(seen[3]) <= set(seen[2]) and len(set(seen[3])) > 40
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in found) == seen[3]
