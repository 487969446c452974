"""Token ids of documents in a compressed table that can be decoded in parallel.

The output is a Parquet table with one row per segment: a run of documents in
id order.  A segment holds one table of token frequencies, the ids as
independent blocks coded with these frequencies (see ``rans``), and the id and
token count of each document.  ``part`` and ``first`` place it in the whole
sequence: segments are ordered by them, and ``first`` counts the ids before the
segment within its part.  Spark commits the rows, so a task that is run again
leaves no half-written or doubled data.
"""

from __future__ import annotations

import os
import threading
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import compress, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skiffle.llm.frames import documents
from skiffle.llm.rans import Decoder, Encoder, Frequencies
from skiffle.session import fresh_path

SEGMENT_TOKENS = 1 << 21
BLOCKS_PER_SEGMENT = 4
LANES = 2048
CHECKPOINT_STEPS = 64
END_OF_DOCUMENT = 0
#: Pieces of text that a worker process learns before it forgets those it has not met since it last forgot some; it holds up to twice as many.
REMEMBERED = 400_000

#: New pieces that the tokenizer gets at once; what it returns for them takes many times the memory of their ids.
LEARNED_TOGETHER = 2_000

#: Seconds after which a worker process without further texts to encode forgets all pieces.
IDLE_SECONDS = 3.0

#: Bytes of text whose pieces are looked up together.
CHUNK_BYTES = 1 << 22

#: White space other than spaces and line feeds.
_OTHER_SPACE = "[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_IS_SPACE = np.isin(np.arange(256), list(b" \n"))
_IS_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_IS_PLAIN = np.array([x < 128 and chr(x).isalnum() for x in range(256)])

SEGMENT_SCHEMA = "part int, first long, frequencies binary, blocks array<binary>, doc_ids array<long>, counts array<int>"


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All pieces of the texts in turn, and the number of pieces before each text and after the last.

    A piece is a word with the spaces and line feeds before it.  A mark that
    ends a word after an ASCII letter or digit is a piece of its own.
    """
    places = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    space = _IS_SPACE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    last = np.append(space[1:], True)
    last[places[1:][places[1:] > 0] - 1] = True
    starts[1:-1] |= (_IS_MARK[data] & last)[1:] & _IS_PLAIN[data[:-1]]
    starts[places] = True
    cuts = np.flatnonzero(starts).astype(np.int32)
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(cuts, places)


class PieceEncoder:
    """Encodes texts by a byte-level tokenizer, each distinct piece between spaces only once.

    Byte-level tokenizers split a text before white space that follows another
    character, and between a letter or digit and a mark, so the ids of a text
    are those of its pieces in turn.  New pieces are encoded together and told
    apart by the bytes that each id stands for.  Texts that hold white space
    other than spaces and line feeds are encoded whole, and so are texts that
    hold one of the tokens added to the vocabulary, which the tokenizer finds
    before it splits the text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def _library(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: list[str], joined: str) -> None:
        ids = self._library(joined)
        sizes = map(len, pieces) if joined.isascii() else (len(x.encode()) for x in pieces)
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(list(sizes))) + 1
        flat, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (ends * ids.itemsize).tolist(), strict=True):
            self._known[piece] = flat[start:end]
            start = end

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self._known) > REMEMBERED:
            self._earlier, self._known = self._known, {}
        found = list(map(self._known.get, pieces))
        missing = list(compress(range(len(found)), map(is_, found, repeat(None))))
        new = list(map(pieces.__getitem__, missing))
        if new and self._earlier:
            earlier = list(map(self._earlier.get, new))
            self._known.update(compress(zip(new, earlier, strict=True), earlier))
            new = list(compress(new, [ids is None for ids in earlier]))
        # only pieces that begin with white space and end with another character stay apart when joined
        together = [x for x in new if x[0] in " \n" and x[-1] not in " \n"]
        joined = "".join(together)
        if any(token in joined for token in self._added):
            together = []
        for start in range(0, len(together), LEARNED_TOGETHER):
            some = together[start : start + LEARNED_TOGETHER]
            self._learn(some, "".join(some))
        if len(together) < len(new):
            for piece in new:
                if piece not in self._known:
                    self._learn([piece], piece)
        for at in missing:
            found[at] = self._known[pieces[at]]
        return found

    def encode_all(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; those of null are none."""
        whole = pc.match_substring_regex(texts, _OTHER_SPACE)
        for token in self._added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = whole.fill_null(False)
        pieces, places = _pieces(pc.if_else(whole, "", texts.fill_null("")))
        distinct = pieces.dictionary_encode()
        ids = pa.array(self._ids_of(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        flat = np.frombuffer(b"" if not len(ids) else ids.buffers()[2], "<u4")
        ends = np.frombuffer(ids.buffers()[1], np.int64)[places] // flat.itemsize if len(ids) else places
        found = [flat[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]
        for at in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[at] = self._library(texts[int(at)].as_py())
        return found

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def _piece_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _forget() -> None:
    _piece_encoder.cache_clear()
    pa.default_memory_pool().release_unused()


_idle = threading.Timer(0, _forget)


@contextmanager
def shared_encoder(definition: str) -> Iterator[PieceEncoder]:
    """The encoder of this process, with the pieces that earlier tasks learned.

    Spark keeps worker processes for later jobs, which need the memory
    themselves, so the encoder goes when no task has taken it for a while.
    """
    global _idle
    _idle.cancel()
    try:
        yield _piece_encoder(definition)
    finally:
        _idle = threading.Timer(IDLE_SECONDS, _forget)
        _idle.daemon = True
        _idle.start()


def _segment(part: int, first: int, ids: list[np.ndarray], doc_ids: list[int | None], block: int) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    frequencies = Frequencies.of(flat)
    encoder = Encoder(frequencies)
    blocks = [encoder.encode(flat[k : k + block], LANES, CHECKPOINT_STEPS) for k in range(0, len(flat), block)]
    columns = [[part], [first], [frequencies.to_bytes()], [blocks], [doc_ids], [[len(x) for x in ids]]]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    arrays = [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["part", "first", "frequencies", "blocks", "doc_ids", "counts"])


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``CHUNK_BYTES`` of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def _encode(definition: str, end_id: int, segment_tokens: int):
    block = -(-segment_tokens // BLOCKS_PER_SEGMENT)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        part = TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        first = held = 0
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        with shared_encoder(definition) as encoder:
            for some in _chunks(batches):
                for doc_id, found in zip(some.column("doc_id").to_pylist(), encoder.encode_all(some.column("text")), strict=True):
                    ids.append(np.append(found, end))
                    doc_ids.append(doc_id)
                    held += len(ids[-1])
                    if held >= segment_tokens:
                        yield _segment(part, first, ids, doc_ids, block)
                        first, held, ids, doc_ids = first + held, 0, [], []
                pa.default_memory_pool().release_unused()
        if ids:
            yield _segment(part, first, ids, doc_ids, block)

    return run


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            decoder = Decoder(Frequencies.from_bytes(row["frequencies"]))
            ids = np.concatenate([decoder.decode(block) for block in row["blocks"]]).astype("<u4", copy=False)
            ends = np.cumsum(row["counts"], dtype=np.int64)
            starts = ends - row["counts"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            columns = [[row["part"]] * len(ends), row["doc_ids"], row["first"] + starts, row["counts"], sums]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], ["part", "doc_id", "within", "n_tokens", "ids_crc32"]
            )


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_OF_DOCUMENT,
    segment_tokens: int = SEGMENT_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text and write the ids, in ascending order of the document ids, as a new table at ``path``.

    Each document ends with ``end_id``; null and empty texts are that id alone.
    Null ids come first, and rows with the same id stand together.  Other
    columns are ignored.  The tokenizer's file is read here and sent along with
    the job.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_encode(definition, end_id, segment_tokens), SEGMENT_SCHEMA).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the table at ``path``: per document its place in the sequence, its number of ids and their checksum."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = segments.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each task that wrote, so the table is small however large the data are
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    bases = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    decoded = segments.mapInArrow(_decode, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return decoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` below the shared checkpoint folder and return what reading them back gives."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_path(docs.sparkSession, "llm", "token-ids")
    write_token_ids(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_index(docs.sparkSession, path)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token positions, counts and checksums of the stored documents, from the written ids."""
    return encode_documents(documents(spark, tables_dir))
