"""Document scores by a class-based bigram language model learned from the documents themselves.

A word's probability is that of its class after the previous word's class,
times its share of its class.  Frequent words are dealt to classes by exchange
clustering: each word moves to the class that raises the likelihood of the
training text most, until few would move.  Then every other word takes the
class that the words beside it speak for.  Where they speak for none, it stays
in a class that also holds words never seen.  The end of a text is a class of
its own.

A word is frequent when it occurs at least ``FREQUENT_COUNT`` times and makes up
at least ``FREQUENT_SHARE`` of the training tokens, so there are at most 1 / FREQUENT_SHARE of them at any size and they can
be sent to every task.  The classes of all words stay in a table, which is joined with the distinct words of each block of texts.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import documents, stored
from skiffle.llm.words import word_hashes

FREQUENT_SHARE = 2e-5
FREQUENT_COUNT = 20
CLASSES = 48
ROUNDS = 10
#: Of a class's successors, the share of probability taken from the classes' overall frequencies.
BACKOFF = 0.02
#: Characters of text whose words are looked up together, and blocks of that size that a task takes on.
BLOCK_CHARACTERS = 4_000_000
TASK_BLOCKS = 4
#: Distinct words or word pairs that a task counts before it passes them on.
HELD_COUNTS = 1_000_000
END = np.uint64(0x5D1E0F7E87)


def _count(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with their summed counts."""
    order = np.argsort(values) if counts is not None else None
    values = np.sort(values) if order is None else values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    if order is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in turn, each text with its end, and the number of each text."""
    found = [np.append(word_hashes(text.as_py()), END) for text in texts]
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), np.array([len(x) for x in found], np.int64)


def _counted(values_of):
    """Counts of what ``values_of`` finds in the texts, summed up within the task first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                values, counts = _count(values_of(batch.column("text")[start : start + 1_000]))
                held = _count(np.concatenate([held[0], values]), np.concatenate([held[1], counts]))
                if len(held[0]) > HELD_COUNTS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["value", "n"])
                    held = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["value", "n"])

    return run


def _counts(texts: DataFrame, values_of) -> DataFrame:
    return texts.mapInArrow(_counted(values_of), "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Words:
    """The frequent words in order of their hashes; then come the numbers of all rare words and of the end."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def rare(self) -> int:
        return len(self.hashes)

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.where(tokens == END, 1, 0)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, np.where(tokens == END, self.rare + 1, self.rare))

    def pairs(self, texts: pa.Array) -> np.ndarray:
        """Each token's number together with its predecessor's; the end of a text stands before the next."""
        found = self.numbers(_tokens(texts)[0])
        return np.append(self.rare + 1, found[:-1])[: len(found)] * (self.rare + 2) + found


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _take(pairs: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, itself: int) -> None:
    """Take a word out of its class; afterwards ``after`` and ``before`` leave out the word itself."""
    pairs[own] -= after
    pairs[:, own] -= before
    pairs[own, own] += itself
    after[own] -= itself
    before[own] -= itself


def best_class(pairs: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, itself: int, movable: int) -> int:
    """The class in which a word raises the likelihood most.

    ``pairs`` counts class successions, ``after`` and ``before`` the classes
    next to the word, and ``itself`` the times it follows itself.
    """
    after, before, pairs = after.astype(float), before.astype(float), pairs.astype(float)
    total_after, total_before = after.sum(), before.sum()
    _take(pairs, own, after, before, itself)
    diagonal = np.diagonal(pairs)
    rows = (_plogp(pairs + after) - _plogp(pairs)).sum(axis=1) - (_plogp(diagonal + after) - _plogp(diagonal))
    columns = (_plogp(pairs + before[:, None]) - _plogp(pairs)).sum(axis=0) - (_plogp(diagonal + before) - _plogp(diagonal))
    both = _plogp(diagonal + after + before + itself) - _plogp(diagonal)
    left, right = pairs.sum(axis=1) + before, pairs.sum(axis=0) + after
    margins = _plogp(left + total_after) - _plogp(left) + _plogp(right + total_before) - _plogp(right)
    gains = (rows + columns + both - margins)[:movable]
    return int(np.argmax(gains)) if gains.max() > gains[own] + 1e-6 else own


def _neighbours(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each word of a batch with the sides, numbers and counts of its neighbours."""
    places = batch.column(1).offsets.to_numpy()
    columns = [batch.column(k).values.to_numpy() for k in (1, 2, 3)]
    for word, start, end in zip(batch.column(0).to_pylist(), places[:-1], places[1:], strict=True):
        yield word, *(x[start:end] for x in columns)


def _class_pairs(classes: np.ndarray, count: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(count * count, np.int64)
        for batch in batches:
            for word, side, other, n in _neighbours(batch):
                np.add.at(sums, classes[word] * count + classes[other[side == 1]], n[side == 1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * count)), pa.array(sums)], ["value", "n"])

    return run


def _moves(known_classes: np.ndarray, known_pairs: np.ndarray, turn: int):
    """New classes of the words whose turn it is; the others stay, so that words of different tasks do not swap places for ever."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, pairs = known_classes.copy(), known_pairs.copy()
        count, moved = len(pairs), ([], [])
        for batch in batches:
            for word, side, other, n in _neighbours(batch):
                if word % 2 != turn or word >= len(classes) - 2:
                    continue
                after, before = (np.bincount(classes[other[side == k]], n[side == k], count).astype(np.int64) for k in (1, 0))
                itself = n[(side == 1) & (other == word)].sum()
                old = classes[word]
                new = best_class(pairs, old, after, before, itself, count - 2)
                if new != old:
                    _take(pairs, old, after, before, itself)
                    pairs[new] += after
                    pairs[:, new] += before
                    pairs[new, new] += itself
                    classes[word] = new
                    moved[0].append(word)
                    moved[1].append(new)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in moved], ["word", "class"])

    return run


def cluster(bigrams: DataFrame, words: int, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the ``words`` frequent words, of rare words and of the end, and the counts of class successions.

    ``bigrams`` has ``a, b, n``: the word numbers of neighbours and how often they occur.
    A word has at most as many neighbours as there are frequent words, so its row is bounded.
    """
    count = min(CLASSES, max(words, 1)) + 2
    classes = np.append(np.zeros(words, np.int64), [count - 2, count - 1])
    classes[np.argsort(-frequencies, kind="stable")] = np.arange(words) % (count - 2)
    sides = bigrams.select(F.col("a").alias("word"), F.lit(1).alias("side"), F.col("b").alias("other"), "n").unionByName(
        bigrams.select(F.col("b").alias("word"), F.lit(0).alias("side"), F.col("a").alias("other"), "n")
    )
    near = sides.groupBy("word").agg(F.collect_list(F.struct("side", "other", "n")).alias("near"))
    near = stored(near.select("word", "near.side", "near.other", "near.n"), "word-neighbours")

    def successions() -> np.ndarray:
        sums = near.mapInArrow(_class_pairs(classes, count), "value long, n long").groupBy("value").agg(F.sum("n")).collect()
        found = np.zeros(count * count, np.int64)
        for value, n in sums:
            found[value] = n
        return found.reshape(count, count)

    for step in range(ROUNDS if words > 1 else 0):
        for word, new in near.mapInArrow(_moves(classes, successions(), step % 2), "word long, class long").collect():
            classes[word] = new
    return classes, successions()


def _contexts(words: Words, classes: np.ndarray, count: int):
    """How often each rare word follows a class (its context is the class) or stands before one (the class + ``count``).

    ``near`` has a byte for each context of each occurrence of a word.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                tokens = _tokens(batch.column("text")[start : start + 2_000])[0]
                numbers = words.numbers(tokens)
                found = np.append(count - 1, classes[numbers])  # an end stands before the first text
                rare = np.flatnonzero(numbers == words.rare)  # never the last token, which is an end
                rare = rare[np.argsort(tokens[rare])]
                distinct, n = _count(tokens[rare])
                near = np.stack([found[rare], count + found[rare + 2]], axis=1).astype(np.uint8)
                places = np.append(0, 2 * np.cumsum(n)).astype(np.int32)
                near = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(places), pa.py_buffer(near)])
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), near], ["value", "near"])

    return run


def _likeliest(successions: np.ndarray, sizes: np.ndarray):
    """The class of each rare word: the one that raises the likelihood most, if by more than it takes to name a class."""
    count = len(successions)
    follows = np.log(_follows(successions))
    gains = np.concatenate([follows, follows.T])
    gains = gains - gains[:, [count - 2]]
    share = np.log(np.maximum(sizes, 1)) - np.log(max(sizes[count - 2], 1))
    closed = np.where(sizes > 0, 0.0, np.inf)
    closed[count - 2 :] = -np.log(count), np.inf

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                some = batch.slice(start, 1_000)
                near = some.column("near").flatten()
                places = np.frombuffer(near.buffers()[1], np.int32)[near.offset : near.offset + len(near) + 1]
                context = np.frombuffer(near.buffers()[2], np.uint8)[places[0] : places[-1]]
                lengths = np.diff((places - places[0])[np.append(0, np.cumsum(np.diff(some.column("near").offsets.to_numpy())))])
                pairs = np.repeat(np.arange(some.num_rows) * 2 * count, lengths) + context
                n = np.bincount(pairs, minlength=some.num_rows * 2 * count).reshape(-1, 2 * count)
                total = n[:, :count].sum(axis=1)
                gain = n @ gains - total[:, None] * share - closed
                yield pa.RecordBatch.from_arrays(
                    [some.column("value"), pa.array(total), pa.array(gain.argmax(axis=1))], ["value", "n", "class"]
                )

    return run


def _follows(successions: np.ndarray) -> np.ndarray:
    """Probability of each class after another."""
    overall = successions.sum(axis=0) + 1.0
    follows = (successions + BACKOFF) / (successions.sum(axis=1, keepdims=True) + BACKOFF * len(successions))
    return (1 - BACKOFF) * follows + BACKOFF * overall / overall.sum()


def word_classes(texts: DataFrame, vocabulary: DataFrame, total: int) -> tuple[DataFrame, int]:
    """``value, n, class`` of every word of ``texts``, given their counts, and the number of classes.

    The last class is that of the end, the one before it that of words whose neighbours speak for no other.
    """
    end = int(END.view(np.int64))
    often = vocabulary.where((F.col("n") >= max(FREQUENT_COUNT, FREQUENT_SHARE * total)) & (F.col("value") != end)).collect()
    hashes = np.array([row["value"] for row in often], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    words = Words(hashes[order], np.array([row["n"] for row in often], np.int64)[order])
    width = words.rare + 2
    pairs = _counts(texts, words.pairs)
    bigrams = pairs.select(F.expr(f"value div {width}").alias("a"), (F.col("value") % width).alias("b"), "n")
    classes, successions = cluster(bigrams, words.rare, words.counts)
    count = len(successions)
    contexts = texts.mapInArrow(_contexts(words, classes, count), "value long, near binary").repartition("value")
    contexts = contexts.groupBy("value").agg(F.collect_list("near").alias("near"))
    rare = contexts.mapInArrow(_likeliest(successions, successions.sum(axis=0)), "value long, n long, class long")
    known = [(int(h), int(n), int(c)) for h, n, c in zip(words.hashes.view(np.int64), words.counts, classes[:-2], strict=True)]
    frequent = texts.sparkSession.createDataFrame(known, "value long, n long, class long")
    ends = vocabulary.where(F.col("value") == end).select("value", "n", F.lit(count - 1).cast("long").alias("class"))
    return stored(frequent.unionByName(rare).unionByName(ends), "word-classes"), count


def _packed(places: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    return pa.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks: the distinct words of a block, most frequent first, and each token's place among them."""
    for batch in batches:
        sizes = [len(text.as_py() or "") for text in batch.column("text")]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_CHARACTERS)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if start == end:
                continue
            some = batch.slice(start, end - start)
            tokens, lengths = _tokens(some.column("text"))
            words, places, n = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            words, places = words[order], np.argsort(order)[places]
            row = [secrets.randbits(63)], [some.column("doc_id")], [some.column("held_out")], [lengths], [words.view(np.int64)]
            kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.int64())
            arrays = [pa.array([x[0].to_pylist()] if isinstance(x[0], pa.Array) else x, kind) for x, kind in zip(row, kinds, strict=True)]
            arrays.append(pa.array([_packed(places)], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, ["block", "doc_id", "held_out", "lengths", "words", "places"])


_RESOLVED = "doc_id long, held_out boolean, tokens long, known long, base double, emits double, classes binary"


def _resolve(sizes: np.ndarray, distinct: np.ndarray):
    """Per text of a block the classes of its tokens, and sums over the tokens of what does not depend on their order."""
    shared = len(sizes) - 2

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, held, lengths = (block.column(x)[0].values for x in ("doc_id", "held_out", "lengths"))
        lengths = lengths.to_numpy()
        places = _unpacked(block.column("places")[0].as_py(), int(lengths.sum()))
        width = int(places.max()) + 1
        counts, classes = np.zeros(width, np.int64), np.full(width, shared)
        place = found.column("place").to_numpy()
        counts[place], classes[place] = found.column("n").to_numpy(), found.column("class").to_numpy()
        # one word never seen belongs to the shared class
        more = (classes == shared).astype(int)
        emits = np.log10(np.maximum(counts + more, 1)) - np.log10(np.maximum(sizes[classes] + more * (distinct[shared] + 1), 1))
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x[places], starts) for x in ((counts > 0).astype(np.int64), np.log10(counts + 1.0), emits)]
        own, ends = classes.astype(np.uint8)[places].tobytes(), np.cumsum(lengths)
        texts = pa.array([own[a:b] for a, b in zip(starts, ends, strict=True)], pa.binary())
        names = ["doc_id", "held_out", "tokens", "known", "base", "emits", "classes"]
        return pa.Table.from_arrays([ids, held, pa.array(lengths), *map(pa.array, sums), texts], names)

    return run


def _successions(classes: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class with that before it, as one number, and where the texts begin; an end stands before each text."""
    texts = classes.to_pylist()
    found = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    lengths = np.array([len(x) for x in texts], np.int64)
    return np.append(count - 1, found[:-1])[: len(found)] * count + found, np.cumsum(lengths) - lengths


def _count_successions(count: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(count * count, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                sums += np.bincount(_successions(batch.column("classes")[start : start + 1_000], count)[0], minlength=count * count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * count)), pa.array(sums)], ["value", "n"])

    return run


def _score(follows: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "tokens", "known", "base"]
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                some = batch.slice(start, 1_000)
                pairs, starts = _successions(some.column("classes"), len(follows))
                score = np.add.reduceat(follows.ravel()[pairs], starts) + some.column("emits").to_numpy()
                yield pa.RecordBatch.from_arrays([*(some.column(x) for x in names), pa.array(score)], [*names, "score"])

    return run


def score_documents(docs: DataFrame, held_out: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by models learned from the rows for which ``held_out`` is not true.

    ``base_score`` is the text's log10 probability under word frequencies with
    one added to each count, ``score`` that under the class model.  Tokens are
    the words, A-Z as a-z, and the end of the text; ``n_known`` of them occur in
    training.  Null and empty texts consist of their end.  Repeated rows are
    kept and count as often; other columns are ignored.  Without training rows
    all words are unknown.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).cast("string").alias("text"),
    )
    training = texts.where(~F.col("held_out")).select("text")
    vocabulary = stored(_counts(training, lambda x: _tokens(x)[0].view(np.int64)), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, count = word_classes(training, vocabulary, total)
    sizes, members = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for own, n, words in known.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        sizes[own], members[own] = n, words
    schema = "block long, doc_id array<long>, held_out array<boolean>, lengths array<long>, words array<long>, places binary"
    blocks = stored(texts.mapInArrow(_blocks, schema), "text-blocks")
    tasks = max(1, blocks.count() // TASK_BLOCKS)
    asked = blocks.select("block", F.posexplode("words").alias("place", "value"))
    found = asked.join(known, "value").select(F.col("block").alias("asked_by"), "place", "n", F.col("class").cast("byte"))
    found = found.repartition(tasks, "asked_by").groupBy("asked_by")
    answered = blocks.drop("words").repartition(tasks, "block").groupBy("block").cogroup(found)
    resolved = stored(answered.applyInArrow(_resolve(sizes, members), _RESOLVED), "text-classes")
    successions = np.zeros(count * count, np.int64)
    pairs = resolved.where(~F.col("held_out")).select("classes").mapInArrow(_count_successions(count), "value long, n long")
    for value, n in pairs.groupBy("value").agg(F.sum("n")).collect():
        successions[value] = n
    follows = np.log10(_follows(successions.reshape(count, count)))
    scored = resolved.mapInArrow(_score(follows), "doc_id long, held_out boolean, tokens long, known long, base double, score double")
    return scored.select(
        "doc_id",
        "held_out",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the stored documents; a seventh of them, chosen by their id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(documents(spark, tables_dir), held_out)
