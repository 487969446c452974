"""Long passages that occur in several texts, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: in every stretch of
``min_words`` words, the place whose next few words have the smallest hash.
Copies of a passage choose the same places, so their suffixes stand together
once all are sorted.  Each run of ``min_words`` words around a place is looked
up among those around places with the same first words, and is part of a
passage if another text has it.  How far a suffix agrees with its neighbours in
sorted order bounds the runs that can have a copy at all.

The suffixes are sorted by Spark over ranges, so one passage that a third of
all texts share is spread over many tasks.  A task knows all copies of a run
unless the words behind the place agree with the first or last suffix that it
holds.  Places with such runs are sorted once more, by the words before them,
which settles most of the rest in the same way; what remains is counted over
all tasks.  Suffixes whose first words occur nowhere else are left out before
the sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.llm.frames import documents, stored
from skiffle.llm.words import mix, windows, word_hashes

MIN_WORDS = 50
#: Suffixes with the same first words that a task settles by itself; more are settled by all tasks together.
HELD_ROWS = 50_000

_SUFFIX = "key long, doc_id long, anchor long, at int, right binary, left binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _first_words(min_words: int) -> int:
    """Number of words whose hash decides between places."""
    return max(2, min_words // 6)


def minimisers(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that are the smallest of some stretch of ``min_words`` words, and the hashes of the words there."""
    first = _first_words(min_words)
    found = windows(hashes, first)
    width = min_words - first + 1
    if len(found) < width:
        return np.empty(0, np.int64), found[:0]
    lowest = _sliding(found, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(_sliding(padded, width, np.maximum) == found)
    return places, found[places]


def _anchors(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors, places = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for key, group, text in zip(batch.column("key").to_pylist(), batch.column("group").to_pylist(), batch.column("text"), strict=True):
                at, found = minimisers(word_hashes(text.as_py()), min_words)
                keys.append(np.full(len(at), key, np.int64))
                anchors.append(mix(found + np.array([group], np.int64).view(np.uint64)))
                places.append(at)
            arrays = [np.concatenate(keys), np.concatenate(anchors).view(np.int64), np.concatenate(places).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "anchor", "at"])

    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose anchor several texts have, from rows sorted by anchor and key.

    The first and last anchor of a batch may go on elsewhere, so their places stay.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, keys = batch.column("anchor").to_numpy(), batch.column("key").to_numpy()
        opens = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ends = np.append(opens[1:], len(anchors))
        several = keys[opens] != keys[ends - 1]
        several[[0, -1]] = True
        yield batch.filter(pa.array(np.repeat(several, ends - opens)))


def _suffixes(min_words: int):
    """The words to the right and left of each kept place, as 16-bit codes; zeros stand beyond the text's ends."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(min_words)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in ("key", "doc_id", "text", "anchors", "places")}
                codes = (word_hashes(one["text"]) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
                padded = np.concatenate([np.zeros(min_words, np.uint16), codes, np.zeros(min_words, np.uint16)])
                for start in range(0, len(one["places"]), 4_000):
                    at = np.array(one["places"][start : start + 4_000])
                    right = padded[(at + min_words)[:, None] + reach]
                    left = padded[(at + min_words - 1)[:, None] - reach]
                    count = len(at)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([one["key"]] * count, pa.int64()),
                            pa.array([one["doc_id"]] * count, pa.int64()),
                            pa.array(one["anchors"][start : start + 4_000], pa.int64()),
                            pa.array(at.astype(np.int32)),
                            pa.array([x.tobytes() for x in right], pa.binary()),
                            pa.array([x.tobytes() for x in left], pa.binary()),
                        ],
                        ["key", "doc_id", "anchor", "at", "right", "left"],
                    )

    return run


def _matched(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differ = (codes != others) | (codes == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), codes.shape[1])


def _agreement(codes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Number of words that a row can share with any other of its anchor, for rows sorted by anchor and ``codes``.

    The first and last row may have closer neighbours elsewhere, so theirs is all words up to the text's end.
    """
    most = np.zeros(len(codes), np.int32)
    same = np.flatnonzero(anchors[1:] == anchors[:-1])
    common = _matched(codes[same], codes[same + 1])
    most[same] = common
    most[same + 1] = np.maximum(most[same + 1], common)
    most[[0, -1]] = np.count_nonzero(codes[[0, -1]], axis=1)
    return most


def _edge_agreement(codes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Number of words that a row can share with rows of its anchor beyond these, which are sorted by anchor and ``codes``."""
    first, last = (np.where(anchors == anchors[edge], _matched(codes, codes[[edge]]), 0) for edge in (0, -1))
    return np.maximum(first, last).astype(np.int32)


class _Suffixes:
    """Columns of sorted suffixes as arrays."""

    def __init__(self, rows: pa.Table) -> None:
        self.key, self.anchor, self.at = (rows.column(x).to_numpy() for x in ("key", "anchor", "at"))
        self.doc_id = rows.column("doc_id").combine_chunks()
        self.right, self.left = (np.frombuffer(b"".join(rows.column(x).to_pylist()), np.uint16).reshape(rows.num_rows, -1) for x in ("right", "left"))

    def runs(self, min_words: int, after: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Equal runs of ``min_words`` words, for each number of words that stand before the place.

        Gives that number, the rows with a run that is possible by ``after`` and ``before``, the hashes of these
        runs in ascending order, and the lowest and highest key that has the same run.
        """
        last = min_words - _first_words(min_words)
        low, high = min_words - after, np.minimum(np.minimum(before, self.at), last)
        rows = np.flatnonzero(low <= high)
        low, high, right, left = low[rows], high[rows], self.right[rows].T.astype(np.uint64), self.left[rows].T.astype(np.uint64)
        factors = mix(np.arange(1, 2 * min_words + 1, dtype=np.uint64)) | np.uint64(1)
        sums = mix(self.anchor[rows].view(np.uint64)) + (right * factors[:min_words, None]).sum(axis=0, dtype=np.uint64)
        for offset in range(last + 1):
            if offset:
                sums += left[offset - 1] * factors[min_words + offset - 1] - right[min_words - offset] * factors[min_words - offset]
            possible = np.flatnonzero((low <= offset) & (offset <= high))
            if not len(possible):
                continue
            hashes = mix(sums[possible] + np.uint64(offset))
            order = np.argsort(hashes)
            hashes, found = hashes[order], rows[possible[order]]
            opens = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            sizes = np.diff(np.append(opens, len(hashes)))
            lowest, highest = (np.repeat(pick.reduceat(self.key[found], opens), sizes) for pick in (np.minimum, np.maximum))
            yield offset, found, hashes.view(np.int64), lowest, highest


class _Reach:
    """The words around each place that runs found in other texts cover; all these runs hold the place, so they are one stretch."""

    def __init__(self, suffixes: _Suffixes, min_words: int) -> None:
        self._suffixes, self._min_words = suffixes, min_words
        self._least, self._most = np.full(len(suffixes.at), -1, np.int32), np.full(len(suffixes.at), -1, np.int32)

    def add(self, rows: np.ndarray, offset: int) -> None:
        """Note runs that begin ``offset`` words before the place; ``offset`` never decreases."""
        self._least[rows] = np.where(self._least[rows] < 0, offset, self._least[rows])
        self._most[rows] = offset

    def columns(self) -> dict[str, pa.Array]:
        rows = np.flatnonzero(self._most >= 0)
        at = self._suffixes.at[rows]
        return {
            "key": pa.array(self._suffixes.key[rows]),
            "doc_id": self._suffixes.doc_id.take(pa.array(rows)),
            "start": pa.array(at - self._most[rows], pa.int32()),
            "end": pa.array(at - self._least[rows] + self._min_words, pa.int32()),
        }


def _batches(columns: dict[str, pa.Array], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of ``schema`` with nulls in the columns that are not given."""
    count = len(next(iter(columns.values())))
    if count:
        arrays = [columns[x.name] if x.name in columns else pa.nulls(count, x.type) for x in schema]
        yield from pa.Table.from_arrays(arrays, schema=schema).combine_chunks().to_batches()


_SPAN = [("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
_SETTLED = pa.schema([*_SPAN, ("anchor", pa.int64()), ("at", pa.int32()), ("right", pa.binary()), ("left", pa.binary()), ("after", pa.int32())])
_COUNTED = pa.schema([*_SPAN, ("run", pa.int64()), ("lowest", pa.int64()), ("highest", pa.int64())])


def _settle(min_words: int):
    """Spans that suffixes of a task show together.

    Suffixes whose anchor other tasks may have are passed on too, with the words to the right that they can share there.
    """

    def settled(rows: pa.Table, pass_on: bool = False) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        suffixes = _Suffixes(rows)
        reach = _Reach(suffixes, min_words)
        for offset, found, _, lowest, highest in suffixes.runs(min_words, _agreement(suffixes.right, suffixes.anchor), suffixes.at):
            reach.add(found[lowest != highest], offset)
        yield from _batches(reach.columns(), _SETTLED)
        if pass_on:
            columns = {x: rows.column(x) for x in ("key", "doc_id", "anchor", "at", "right", "left")}
            yield from _batches(columns | {"after": pa.array(_edge_agreement(suffixes.right, suffixes.anchor))}, _SETTLED)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        shared: int | None = None  # the anchor whose suffixes are passed on
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is None:
                shared = batch.column("anchor")[0].as_py()
            else:
                rows = pa.concat_tables([held, rows])
            anchors = rows.column("anchor").to_numpy()
            first, last = np.searchsorted(anchors, shared, "right"), np.searchsorted(anchors, anchors[-1], "left")
            yield from settled(rows.slice(0, first), pass_on=True)
            yield from settled(rows.slice(first, max(0, last - first)))
            held = rows.slice(max(first, last))
            if held.num_rows > HELD_ROWS:
                shared = int(anchors[-1])
                yield from settled(held, pass_on=True)
                held = held.slice(0, 0)
        if held is not None:
            yield from settled(held, pass_on=True)

    return run


def _count_runs(min_words: int):
    """Spans that suffixes of a batch show together, and once each run that other batches may have too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            suffixes = _Suffixes(pa.Table.from_batches([batch]))
            reach = _Reach(suffixes, min_words)
            after, beyond = batch.column("after").to_numpy(), _edge_agreement(suffixes.left, suffixes.anchor)
            for offset, found, runs, lowest, highest in suffixes.runs(min_words, after, _agreement(suffixes.left, suffixes.anchor)):
                several, elsewhere = lowest != highest, beyond[found] >= offset
                reach.add(found[several], offset)
                once = several & elsewhere & np.concatenate([[True], runs[1:] != runs[:-1]])
                yield from _batches({"run": pa.array(runs[once]), "lowest": pa.array(lowest[once]), "highest": pa.array(highest[once])}, _COUNTED)
                single = ~several & elsewhere
                alone = found[single]
                start = suffixes.at[alone] - offset
                columns = {"key": pa.array(suffixes.key[alone]), "doc_id": suffixes.doc_id.take(pa.array(alone))}
                columns |= {"start": pa.array(start, pa.int32()), "end": pa.array(start + min_words, pa.int32())}
                columns |= {"run": pa.array(runs[single]), "lowest": columns["key"], "highest": columns["key"]}
                yield from _batches(columns, _COUNTED)
            yield from _batches(reach.columns(), _COUNTED)

    return run


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a text joined into passages, one row per text."""
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    numbered = spans.withColumn("opens", opened.cast("int")).withColumn("passage", F.sum("opens").over(upto))
    passages = numbered.groupBy("key", "passage").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.groupBy("key").agg(
        F.first("doc_id").alias("doc_id"),
        F.sum(F.col("end") - F.col("start")).alias("repeated_words"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
    )


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text", group_col: str | None = None
) -> DataFrame:
    """``doc_id, repeated_words, passages`` of every text with a passage that another text has too.

    A passage is a run of at least ``min_words`` words, A-Z counting as a-z,
    given as the positions of its first word and of the word after its last.
    With ``group_col`` only texts of the same group are compared.  Whole copies
    are passages like others; rows that repeat an id with the same text count
    as one.  Null, empty and shorter texts have no passages.  Other columns are
    ignored.  Words are compared by 15-bit codes beyond the first few, so a
    passage may end a word late once in some 30,000 times.
    """
    group = F.xxhash64(group_col) if group_col else F.lit(0).cast("long")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), group.alias("group"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = stored(texts.select("key", "group", "text").mapInArrow(_anchors(min_words), "key long, anchor long, at int"), "anchors")
    order = ["anchor", "key", "at"]
    places = (
        anchors.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_shared, anchors.schema)
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "anchor")).alias("found"))
        .select("key", F.col("found.at").alias("places"), F.col("found.anchor").alias("anchors"))
    )
    suffixes = stored(
        texts.drop("group").join(places, "key").dropDuplicates(["key"]).mapInArrow(_suffixes(min_words), _SUFFIX), "suffixes"
    )
    span = ["key", "doc_id", "start", "end"]
    order = ["anchor", "right", "left", "key", "at"]
    schema = "key long, doc_id long, start int, end int, anchor long, at int, right binary, left binary, after int"
    settled = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_settle(min_words), schema), "matches")
    order = ["anchor", "left", "right", "key", "at"]
    schema = "key long, doc_id long, start int, end int, run long, lowest long, highest long"
    spread = settled.where("at is not null").drop("start", "end").repartitionByRange(*order).sortWithinPartitions(*order)
    counted = stored(spread.mapInArrow(_count_runs(min_words), schema), "runs")
    several = counted.where("run is not null").groupBy("run").agg(F.min("lowest").alias("a"), F.max("highest").alias("b")).where("a != b")
    across = counted.where("run is not null and key is not null").join(several, "run").select(span)
    spans = settled.where("at is null").select(span).unionByName(counted.where("run is null").select(span)).unionByName(across).distinct()
    return _merged(spans).drop("key")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several stored documents share."""
    return repeated_passages(documents(spark, tables_dir))
