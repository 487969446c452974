"""Quality rules on repetition: how much of a text lies in repeated lines and word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import documents
from skiffle.llm.words import windows, word_hashes, word_lengths

SYMBOLS = "#*$%&|<>"

#: Largest share of a text's word characters that may lie in repeats of word sequences, by their length in words.
REPEATED_SHARE = {5: 0.20, 7: 0.18, 10: 0.16}
#: The same for lines that repeat an earlier line.
REPEATED_LINE_SHARE = 0.20
MIN_WORDS = 50
#: Largest percentage of the words that may stand in a three-word sequence found twice or more.
MAX_REPEAT_PERCENT = 50


def _spread(windows_hit: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Words inside any of the marked windows."""
    inside = np.zeros(n_words, bool)
    for k in range(width):
        inside[k : k + len(windows_hit)] |= windows_hit
    return inside


def repeated_words(hashes: np.ndarray, width: int, first_too: bool) -> np.ndarray:
    """Marks the words inside a ``width``-word sequence that occurs twice or more, its first occurrence included or not."""
    found = windows(hashes, width)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(hashes), bool)
    hit = twice[np.searchsorted(twice[:-1], found)] == found
    if not first_too:
        hit[np.unique(found, return_index=True)[1]] = False
    return _spread(hit, width, len(hashes))


def _line_repeats(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    met: set[str] = set()
    count = characters = 0
    for line in text.split("\n"):
        if line in met:
            count += 1
            characters += int(word_lengths(line).sum())
        elif line.strip(" \t\r\v\f"):
            met.add(line)
    return count, characters


def measure(text: str | None) -> tuple:
    text = text or ""
    hashes = word_hashes(text, fold_case=False)
    lengths = word_lengths(text)
    total = int(lengths.sum())
    lines, line_characters = _line_repeats(text)
    shares: list[float] = []
    for width in sorted(REPEATED_SHARE):  # without repeats of one length there are none of a greater one
        none = not total or (shares and not shares[-1])
        shares.append(0.0 if none else float(lengths[repeated_words(hashes, width, False)].sum() / total))
    return (
        len(hashes),
        total,
        sum(map(text.count, SYMBOLS)),
        lines,
        int(repeated_words(hashes, 3, True).sum()),
        line_characters / total if total else 0.0,
        shares,
    )


_MEASURES = pa.schema(
    [(x, pa.int64()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("line_share", pa.float64()), ("repeated_shares", pa.list_(pa.float64()))]
)


def _measure_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = list(zip(*(measure(text.as_py()) for text in batch.column("__text")), strict=True)) or [[]] * len(_MEASURES)
        arrays = [pa.array(x, field.type) for x, field in zip(columns, _MEASURES, strict=True)]
        kept = [(batch.schema.field(k), batch.column(k)) for k in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([x for _, x in kept] + arrays, schema=pa.schema([x for x, _ in kept] + list(_MEASURES)))


def repetition_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Repetition figures and a verdict for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in three-word
    sequences found twice or more.  ``kept``: not so, and the share of word
    characters in repeats of lines and of 5, 7 and 10-word sequences (first
    occurrences not counted) is within its bounds.  Null and blank texts have
    no words and fail.  ``carry`` names further columns to return; the text is
    returned if it is among them.
    """
    types = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "line_share double, repeated_shares array<double>"
    )
    named = docs.select(F.col(id_col).alias("doc_id"), *carry, F.col(text_col).cast("string").alias("__text"))
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in named.schema[:-1])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = F.col("line_share") <= REPEATED_LINE_SHARE
    for at, width in enumerate(sorted(REPEATED_SHARE)):
        within &= F.col("repeated_shares")[at] <= REPEATED_SHARE[width]
    return (
        named.mapInArrow(_measure_all, f"{kept}, {types}")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & within)
    )


def well_formed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return repetition_verdicts(rows, carry=("row",)).where("kept").select("row.*")


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdicts for the stored documents."""
    return repetition_verdicts(documents(spark, tables_dir))
