"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Every task builds weighted automata of the word sequences in its texts, cut
into ranges of sequences.  The automata of each range are united, which gives
the counts of all frequent phrases.  Parts of phrases are then looked up among
the phrases and words, as every part of a frequent phrase is frequent itself.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiffle.llm.frames import documents, stored
from skiffle.llm.transducers import WORDS, build, cut_places, prefix_weights, summed, union
from skiffle.llm.words import mix, word_hashes

MIN_COUNT = 30
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
COVERED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2_000
UNKNOWN_LANGUAGE = "und"

WORDS_HELD = 500_000
SEQUENCES_HELD = 1_500_000
RANGE_SEQUENCES = 2_000_000
TEXT_BYTES = 4_000_000
#: Words of the texts that the ranges are chosen from, sequences taken from them, and ranges, at most.
SAMPLED_WORDS, SAMPLED_SEQUENCES, MAX_RANGES = 5_000_000, 50_000, 5_000
#: Bits of the filter that tells tasks which words may be frequent.
FILTER_BITS = 1 << 25
#: Parts that occur more often than once in so many words are looked up apart from the others.
COMMON_SHARE = 1_000

CODES = [f"w{k}" for k in range(1, WORDS + 1)]
_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


# ---------------------------------------------------------------- in tasks


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, joined texts) in lower case, with a line feed between pieces, a few megabytes at a time."""
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for lang, rows in groupby(sorted(range(len(langs)), key=langs.__getitem__), key=langs.__getitem__):
            held, size = [], 0
            for row in rows:
                held.append(texts[row].as_py().encode("utf-8", "surrogatepass"))
                size += len(held[-1])
                if size >= TEXT_BYTES:
                    yield lang, b"\n".join(held).lower().translate(_BREAKS)
                    held, size = [], 0
            if held:
                yield lang, b"\n".join(held).lower().translate(_BREAKS)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) for the words of a task, and with a null word for all of them."""
    found: dict[str, Counter] = {}

    def rows() -> pa.RecordBatch:
        listed = [(lang, word.decode("utf-8", "replace"), n) for lang, counter in found.items() for word, n in counter.items()]
        listed += [(lang, None, counter.total()) for lang, counter in found.items()]
        columns = list(zip(*listed, strict=True)) or [[], [], []]
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "word", "n"])

    for lang, text in _texts(batches):
        found.setdefault(lang, Counter()).update(text.split())
        if sum(map(len, found.values())) >= WORDS_HELD:
            yield rows()
            found.clear()
    yield rows()


def _codes(lang: str, text: bytes) -> np.ndarray:
    """A number per word that depends on the word and the language."""
    salt = int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest())
    return mix(word_hashes(text.decode("utf-8", "surrogatepass"), fold_case=False) + np.uint64(salt))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``code`` to words."""
    for batch in batches:
        pairs = zip(batch.column("lang").to_pylist(), batch.column("word").to_pylist(), strict=True)
        codes = [_codes(lang, word.encode("utf-8", "surrogatepass"))[0] for lang, word in pairs]
        code = pa.array(np.array(codes, np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns, code], [*batch.schema.names, "code"])


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BITS, bool)
    for batch in batches:
        bits[batch.column("code").to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(FILTER_BITS)] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])


def _sequences(lang: str, text: bytes, frequent: np.ndarray) -> np.ndarray:
    """The sequences of two to four frequent words that start at each word, within pieces, as columns."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | (data == 9) | (data == 10)
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    codes = _codes(lang, text)
    place = codes % np.uint64(FILTER_BITS)
    known = (frequent[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
    rows = np.zeros((WORDS, len(codes)), np.uint64)
    rows[0], going = codes, known
    for k in range(1, min(WORDS, len(codes))):
        going = going[:-1] & known[k:] & (piece[k:] == piece[:-k])
        rows[k, : len(going)] = np.where(going, codes[k:], 0)
    return rows[:, rows[1] != 0]


def _sampled(frequent, every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8)
        for lang, text in _texts(batches):
            found = _sequences(lang, text, bits)
            # Chosen by a hash of place and word, so repeated texts do not always give the same ones.
            found = found[:, mix(found[0] + np.arange(found.shape[1], dtype=np.uint64)) % np.uint64(every) == 0]
            yield pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)) for row in found], CODES)

    return run


def _automata(frequent, cuts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8)
        held, size = [], 0

        def ranges() -> Iterator[pa.RecordBatch]:
            words, counts = summed(np.hstack(held), np.ones(size, np.int64))
            ends = [0, *cut_places(words, cuts.value), len(counts)]
            for at, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    parts = build(words[:, a:b], counts[a:b])
                    yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), *(pa.array([x], pa.binary()) for x in parts)], _AUTOMATON)

        for lang, text in _texts(batches):
            held.append(_sequences(lang, text, bits))
            size += held[-1].shape[1]
            if size >= SEQUENCES_HELD:
                yield from ranges()
                held, size = [], 0
        if size:
            yield from ranges()

    return run


_AUTOMATON = ["range", "alphabet", "shared", "arcs", "weights"]


def _phrases(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([batch.column(c)[at].as_py() for c in _AUTOMATON] for batch in batches for at in range(batch.num_rows))
        for _, automata in groupby(rows, key=lambda row: row[0]):
            words, counts = union((row[1:] for row in automata), SEQUENCES_HELD)
            for size in range(2, WORDS + 1):
                found, weights = prefix_weights(words, counts, size, least)
                columns = [pa.array(np.ascontiguousarray(row).view(np.int64)) for row in found]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(weights)], [*CODES, "n"])

    return run


# ---------------------------------------------------------------- on Spark


def _frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """``lang, word, n, code`` of the words that occur ``least`` times; a null word has the count of all words."""
    words = texts.mapInArrow(_word_counts, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least))
    return stored(words, "frequent-words")


def _word_filter(spark: SparkSession, words: DataFrame):
    """A filter of fixed size for the codes of frequent words, sent to all tasks."""
    parts = words.select("code").repartition(8).mapInArrow(_filter_bits, "bits binary").collect()
    bits = np.bitwise_or.reduce([np.frombuffer(row.bits, np.uint8) for row in parts])
    return spark.sparkContext.broadcast(bits.tobytes())


def _cuts(texts: DataFrame, frequent, total: int) -> np.ndarray:
    """Sequences at which ranges of about ``RANGE_SEQUENCES`` begin, from a sample of bounded size."""
    ranges = min(MAX_RANGES, total // RANGE_SEQUENCES + 1)
    share = min(1.0, SAMPLED_WORDS / max(total, 1))
    every = max(1, int(total * share) // SAMPLED_SEQUENCES)
    rows = texts.sample(share, seed=1).mapInArrow(_sampled(frequent, every), ", ".join(f"{c} long" for c in CODES))
    found = rows.limit(2 * SAMPLED_SEQUENCES).toPandas()[CODES].to_numpy(np.int64).T.copy().view(np.uint64)
    if ranges == 1 or not found.size:
        return np.empty((WORDS, 0), np.uint64)
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.arange(1, ranges) * found.shape[1] // ranges]


def phrase_counts(texts: DataFrame, words: DataFrame, total: int, least: int = MIN_COUNT) -> DataFrame:
    """``w1..w4, n``: how often each phrase of two to four words occurs, if ``least`` times or more; 0 is no word."""
    spark = texts.sparkSession
    frequent = _word_filter(spark, words)
    cuts = _cuts(texts, frequent, total)
    shards = texts.mapInArrow(_automata(frequent, spark.sparkContext.broadcast(cuts)), "range int, alphabet binary, shared binary, arcs binary, weights binary")
    ranged = shards.repartition(cuts.shape[1] + 1, "range").sortWithinPartitions("range")
    parts = ranged.mapInArrow(_phrases(least), ", ".join(f"{c} long" for c in CODES) + ", n long")
    return parts.groupBy(*CODES).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(first: int, last: int) -> list[Column]:
    """Codes of the words from ``first`` up to ``last``, as the first columns of a phrase."""
    return [(F.col(CODES[first + k]) if first + k < last else F.lit(0).cast("long")).alias(f"p{k + 1}") for k in range(WORDS - 1)]


def _looked_up(asked: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Join parts with their counts; the parts of which there are very many are few, and sent to all tasks."""
    key = ["p1", "p2", "p3"]
    common = F.col("n") * COMMON_SHARE > total
    few = F.broadcast(counts.where(common))
    others = asked.join(few.select(*key), key, "left_anti").join(counts.where(~common), key)
    return asked.join(few, key).unionByName(others)


def scored_phrases(phrases: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Add the counts of both parts at the cut with the lowest score, and the score.

    The score of a phrase cut in two is ``floor(2000000 a / (l + r))`` with the
    counts of the phrase and its parts; of equal scores the earliest cut counts.
    """
    size = F.when(F.col("w3") == 0, 2).when(F.col("w4") == 0, 3).otherwise(4)
    sized = phrases.withColumn("size", size)
    zero = F.lit(0).cast("long")
    counts = words.select(F.col("code").alias("p1"), zero.alias("p2"), zero.alias("p3"), "n").unionByName(
        phrases.where("w4 = 0").select(F.col("w1").alias("p1"), F.col("w2").alias("p2"), F.col("w3").alias("p3"), "n")
    )
    asked = None
    for length in range(2, WORDS + 1):
        for cut in range(1, length):
            for side, (a, b) in (("l", (0, cut)), ("r", (cut, length))):
                rows = sized.where(F.col("size") == length).select(
                    *CODES, F.col("n").alias("a"), F.lit(cut).alias("cut"), F.lit(side).alias("side"), *_part(a, b)
                )
                asked = rows if asked is None else asked.unionByName(rows)
    found = _looked_up(asked, counts, total)
    cuts = found.groupBy(*CODES, "a", "cut").agg(*[F.max(F.when(F.col("side") == s, F.col("n"))).alias(s) for s in "lr"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    return cuts.groupBy(*CODES, "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("s")).select(*CODES, "a", "s.l", "s.r", "s.score")


def uncovered_phrases(scored: DataFrame, phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    zero = F.lit(0).cast("long")
    inner = []
    for length, has_length in ((3, F.col("w4") == 0), (4, F.col("w4") != 0)):
        for size in range(2, length):
            for first in range(length - size + 1):
                codes = [(F.col(CODES[first + k]) if k < size else zero).alias(name) for k, name in enumerate(CODES)]
                inner.append(F.when(has_length, F.struct(*codes)))
    around = phrases.where("w3 <> 0").select(F.explode(F.array_compact(F.array(*inner))).alias("p"), F.col("n"))
    around = around.groupBy("p").agg(F.max("n").alias("around")).select("p.*", "around")
    kept = F.col("around").isNull() | (F.lit(100).cast("decimal(3, 0)") * F.col("around") < F.lit(percent).cast("decimal(3, 0)") * F.col("a"))
    return scored.join(around, CODES, "left").where(kept).drop("around")


def collocations(
    docs: DataFrame, least: int = MIN_COUNT, percent: int = COVERED_PERCENT, top: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  Null texts
    are empty, a null language is ``und``.  Only A-Z are lower-cased.  Phrases do
    not cross ``. , ; : ! ?`` or line ends, and their words are separated by
    spaces or tabs.  ``a``, ``l`` and ``r`` count the phrase and its two parts,
    ``n`` all words of the language.  Equal scores are ordered by count, then by
    the phrase's bytes.  Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    every = _frequent_words(texts, least)
    totals = every.where("word is null").select("lang", F.col("n").alias("n"))
    words = stored(every.where("word is not null").mapInArrow(_coded, "lang string, word string, n long, code long"), "word-codes")
    total = totals.agg(F.sum("n")).first()[0] or 0
    phrases = stored(phrase_counts(texts, words, total, least), "phrase-counts")
    kept = uncovered_phrases(scored_phrases(phrases, words, total), phrases, percent)
    spelled = _spelled(kept, words, total)
    order = [F.col("score").desc(), F.col("a").desc()]
    best = Window.partitionBy("lang").orderBy(*order, F.col("phrase"))
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _spelled(phrases: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Replace word codes by the language and the words joined by spaces."""
    places = F.array(*[F.struct(F.lit(k).alias("at"), F.col(c).alias("code")) for k, c in enumerate(CODES)])
    listed = phrases.select("*", F.explode(F.filter(places, lambda p: p["code"] != 0)).alias("p")).select(*phrases.columns, "p.at", "p.code")
    common = F.col("n") * COMMON_SHARE > total
    few = F.broadcast(words.where(common).select("code", "lang", "word"))
    others = listed.join(few.select("code"), "code", "left_anti").join(words.where(~common).select("code", "lang", "word"), "code")
    found = listed.join(few, "code").unionByName(others)
    spelling = F.array_sort(F.collect_list(F.struct("at", "word")))
    return found.groupBy(*phrases.columns).agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(spelling, lambda w: w["word"]), " ").alias("phrase")
    ).drop(*CODES)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of the stored documents."""
    return collocations(documents(spark, tables_dir))
