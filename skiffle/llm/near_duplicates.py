"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

The join filters with several global orders of the shingles.  All shingles are
dealt into m classes by their hash, and order k puts class k first.  Two sets
over the threshold differ in at most d shingles, so under at least m - d of the
m orders their leading classes hold exactly the same shingles.  Documents that
share no leading class are never compared, and a passage that many unrelated
documents quote does not bring them together, as the rest of a class differs.

Pairs are not listed.  Under each shared leading class every set is tied to one
leader; the sets tied to a leader are compared with it, and only those that it
does not already link are compared with the others.

The orders are intersected before sets are compared.  Similar sets share a known
number of leading classes, so a set may leave its weakest leaders as long as
they hold fewer than half of that number: two similar sets still have a class,
hence a leader, in common, and meetings by chance fall away.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.llm.components import connected_components
from skiffle.llm.frames import broadcast_if_small, documents, sorted_groups, stored
from skiffle.llm.words import mix, shingle_set

#: Shingles of one comparison block; larger sets of candidates are split into pairs of blocks.
BLOCK_SHINGLES = 2_000_000


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[int]:
    """First set size of each band; sizes of similar sets lie in the same band or in neighbouring ones."""
    bounds = [1, 2]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, 100 * (bounds[-1] - 1) // percent + 1))
    return bounds


def leading_classes(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of the leading class of a sorted shingle set under each order, and how many a similar set shares at least.

    A band's number of orders follows from the largest difference d that a
    similar pair with its smaller set in the band can have, plus a margin.  An
    empty class says nothing and gives no key, unless a set has more of them
    than the margin covers.
    """
    keys = []
    shared = []
    bounds = size_bands(percent)
    own = bisect_right(bounds, len(shingles)) - 1
    for band in range(max(own - 1, 0), own + 1):
        smaller = bounds[band + 1] - 1
        differ = (100 - percent) * (smaller + 100 * smaller // percent) // (100 + percent)
        if not differ:
            continue  # only equal sets are similar at this size
        margin = 4 + differ // 8
        orders = differ + margin
        classes = (shingles >> np.uint64(32)) * np.uint64(orders) >> np.uint64(32)
        bounds_of = np.searchsorted(classes, np.arange(orders + 1, dtype=np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))
        numbers = np.arange(orders, dtype=np.uint64) + np.uint64(band << 40)
        found = mix(mix(sums[bounds_of[1:]] - sums[bounds_of[:-1]]) + numbers)
        filled = bounds_of[1:] > bounds_of[:-1]
        empty = orders - int(filled.sum())
        keys.append(found[filled] if empty < margin else found)
        shared.append(max(margin - empty, 1))
    return (np.concatenate(keys), min(shared)) if keys else (shingles[:0], 1)


def _set_number(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(width: int, percent: int):
    """Per document its set's size and number, and the leading classes that a similar set shares at least."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, shared = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                numbers.append(_set_number(shingles) if len(shingles) else None)
                shared.append(leading_classes(shingles, percent)[1] if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_number"),
                    pa.array(sizes, pa.int64()),
                    pa.array(numbers, pa.int64()),
                    pa.array(shared, pa.int32()),
                ],
                ["id", "text_number", "n_shingles", "set_number", "shared"],
            )

    return run


def _leading(width: int, percent: int):
    """``key, set_number`` of the leading classes, once for each set that a task meets.

    The rows are many, and most keys belong to one set.  Keys of 48 bits and
    the set's number behind them leave little to write for the rows of one set;
    a key that two classes share by chance only adds a candidate.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                keys, numbers = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for text in batch.column("text")[start : start + 200]:
                    shingles = shingle_set(text.as_py(), width)
                    number = _set_number(shingles) if len(shingles) else None
                    if number is None or number in met:
                        continue
                    met.add(number)
                    keys.append(leading_classes(shingles, percent)[0] & ~np.uint64(0xFFFF))
                    numbers.append(np.full(len(keys[-1]), number, np.int64))
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(numbers))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "set_number"])

    return run


def _sets(width: int):
    """The shingle sets themselves, for the documents that have a candidate."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = [shingle_set(text.as_py(), width) for text in batch.column("text")[start : start + 200]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_set_number, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["set_number", "shingles"],
                )

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect ``sets`` (sorted, distinct) just as all links between them would.

    The first set is compared with all others, then each set that is not yet
    connected with it; so every pair has been compared or is connected.
    """
    sizes = np.array([len(x) for x in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    group = np.arange(len(sets))
    links = []
    marked = np.zeros(len(tokens), np.int64)
    for at in range(len(sets)):
        if at and group[at] == group[0]:
            continue
        own = tokens[starts[at] : starts[at] + sizes[at]]
        marked[own] = 1
        shared = np.add.reduceat(marked[tokens], starts)
        marked[own] = 0
        for other in np.flatnonzero(100 * shared >= percent * (sizes + sizes[at] - shared)):
            if group[other] != group[at]:
                links.append((at, int(other)))
                group[group == group[other]] = group[at]
    return links


def _compare(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, 3):
            numbers = rows.column("set_number").to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
            if links := link_sets(sets, percent):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[x[k]] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
                )

    return run


def _candidates(leading: DataFrame, sets: DataFrame) -> DataFrame:
    """``leader, set_number``: each set with the leaders that it has to be compared under.

    A set leaves its weakest leaders while these hold fewer than half of the
    classes that it shares with any similar set.  A leader never leaves itself.
    """
    under_key = Window.partitionBy("key").orderBy("set_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weakest_first = Window.partitionBy("set_number").orderBy("classes", "leader").rowsBetween(Window.unboundedPreceding, 0)
    tied = (
        leading.select("set_number", F.min("set_number").over(under_key).alias("leader"))
        .where("set_number > leader")
        .repartition("set_number")
        .groupBy("set_number", "leader")
        .agg(F.count("*").alias("classes"))
        .join(sets.select("set_number", "shared"), "set_number")
        .withColumn("left", F.sum("classes").over(weakest_first))
        .where("2 * left >= shared")
        .select("leader", "set_number")
    )
    return stored(tied, "candidate-sets")


def _blocks(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """``leader, i, j, set_number``: the pairs of blocks in which the candidates of a leader are compared."""
    sized = candidates.join(sets.select("set_number", "n_shingles"), "set_number")
    count = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    totals = sized.groupBy("leader").agg(count.alias("blocks"))
    own = F.pmod(F.xxhash64("set_number"), F.col("blocks")).cast("int")
    members = sized.join(totals, "leader").select("leader", "set_number", "blocks", own.alias("own"))
    pairs = members.select("leader", "set_number", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = pairs.select("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_number")
    return members.unionByName(members.select("leader", "i", "j", F.col("leader").alias("set_number")).distinct())


def near_duplicate_components(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_number`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest id that links reach, the document's own included.  A text with
    fewer words than ``width`` is one shingle of all its words.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Repeated
    rows and ids are kept, a null id never names a component of others, and
    other columns are ignored.  ``text_number`` is the text's xxhash64, which
    tells rows with the same id apart.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    numbered = texts.withColumn("text_number", F.xxhash64("text"))
    schema = "id long, text_number long, n_shingles long, set_number long, shared int"
    described = stored(numbered.mapInArrow(_describe(width, percent), schema), "shingle-sets")
    sets = (
        described.where("set_number is not null")
        .groupBy("set_number")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"))
    )
    candidates = _candidates(texts.select("text").mapInArrow(_leading(width, percent), "key long, set_number long"), sets)
    needed = candidates.select("set_number").unionByName(candidates.select(F.col("leader").alias("set_number"))).distinct()
    wanted = sets.join(needed, "set_number").select("first_id").distinct()
    contents = (
        texts.join(wanted, texts["id"].eqNullSafe(wanted["first_id"]), "left_semi")
        .mapInArrow(_sets(width), "set_number long, shingles binary")
        .dropDuplicates(["set_number"])
    )
    blocks = _blocks(candidates, sets).join(contents, "set_number")
    links = (
        blocks.select("leader", "i", "j", (F.col("set_number") != F.col("leader")).alias("led"), "set_number", "shingles")
        .repartition("leader", "i", "j")
        .sortWithinPartitions("leader", "i", "j", "led", "set_number")
        .mapInArrow(_compare(percent), "a long, b long")
    )
    reached = connected_components(links).withColumnRenamed("node", "set_number")
    lowest = sets.join(reached, "set_number").groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = reached.join(lowest, "component").select("set_number", "linked_id")
    named = sets.join(linked, "set_number", "left").select("set_number", F.coalesce("linked_id", "first_id").alias("lowest_id"))
    return (
        described.drop("shared")
        .join(named, "set_number", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("lowest_id", "id").alias("component_id"), "text_number")
    )


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    All columns are kept.  Documents without words are kept, and of rows that
    repeat an id and its text one stays.
    """
    found = near_duplicate_components(docs, width, percent, id_col, text_col)
    key = F.xxhash64("doc_id", "text_number").alias("key")
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(key).agg(F.count("*").alias("copies"))
    kept = stored(kept, "kept-documents")
    row_key = F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(F.col(text_col).cast("string")))
    rows = docs.select(F.struct("*").alias("row"), row_key.alias("key"))
    # only rows that repeat have to be brought together
    single = rows.join(broadcast_if_small(kept.where("copies = 1").select("key")), "key", "left_semi")
    repeated = rows.join(broadcast_if_small(kept.where("copies > 1").select("key")), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the stored documents by 4-word shingles at a similarity of 0.85."""
    return near_duplicate_components(documents(spark, tables_dir), width=4, percent=85)
