"""Token output: exact round trips of the coder, and ids equal to the tokenizer's own."""

from __future__ import annotations

import os
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skiffle.llm import token_output
from skiffle.llm.rans import Decoder, Encoder, Frequencies

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 7, 64, 1_000, 70_001])
@pytest.mark.parametrize("ids_from", ["one", "few", "many"])
def test_coder_round_trip(size, ids_from):
    draw = np.random.default_rng(size)
    ids = {"one": np.full(size, 9), "few": draw.geometric(0.4, size), "many": draw.integers(0, 200_000, size)}[ids_from].astype(np.uint32)
    frequencies = Frequencies.from_bytes(Frequencies.of(ids).to_bytes())
    block = Encoder(frequencies).encode(ids, 64, 16)
    decoder = Decoder(frequencies)
    assert np.array_equal(decoder.decode(block), ids)
    assert np.array_equal(decoder.decode(block, 3, 2), ids[3 * 1024 : 5 * 1024])
    if size > 7:
        damaged = bytearray(block)
        damaged[len(damaged) // 2] ^= 1  # damaged on purpose
        with pytest.raises(ValueError, match="damaged"):
            decoder.decode(bytes(damaged))


def test_pieces_give_the_ids_of_whole_texts():
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = token_output.PieceEncoder(file.read())
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "\r\n", "word", "'s", "12", "ü", "!", "...", "日本", "<|endoftext|>", "x"]
    for _ in range(4_000):
        text = "".join(draw.choices(parts[: draw.choice([3, 16, 16])] + parts[7:], k=draw.randint(0, 12)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents(spark, tmp_path):
    """Ids in document order over several segments and parts, with repeated and missing ids and texts."""
    draw = random.Random(2)
    rows = [(k, " ".join(f"word{draw.randrange(50)}" for _ in range(draw.randrange(80))), 5) for k in draw.sample(range(900), 300)]
    rows += [(1000, None, 5), (1001, "", 5), (1002, "x" * 50_000, 5), (None, "no id", 5), (1003, "twice", 5), (1003, "twice", 5)]
    rows += [(1004, "a <|endoftext|> b", 5), (1005, "after it", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(7)
    path = str(tmp_path / "ids")
    token_output.write_token_ids(docs, path, FILE, segment_tokens=500)
    assert spark.read.parquet(path).count() > 10
    found = token_output.read_token_index(spark, path)
    library = Tokenizer.from_file(FILE)
    start, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda x: -1 if x[0] is None else x[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[1]) == wanted


def test_empty_table(spark):
    assert token_output.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pieces_met_again_are_not_forgotten(monkeypatch):
    """Of more pieces than are remembered, those that keep coming are encoded once."""
    monkeypatch.setattr(token_output, "REMEMBERED", 20)
    with open(FILE, encoding="utf-8") as file:
        encoder = token_output.PieceEncoder(file.read())
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces, joined: (learned.extend(pieces), learn(pieces, joined)))
    texts = [f"often met {' '.join(f'word{k}x{n}' for n in range(8))} again and again" for k in range(30)]
    library = Tokenizer.from_file(FILE)
    assert all(encoder.encode(x).tolist() == library.encode(x, add_special_tokens=False).ids for x in texts)
    assert learned.count(" again") == learned.count(" met") == 1


def test_words_are_learned_once_with_and_without_a_mark(monkeypatch):
    """Texts are encoded together, and a word before a comma or a full stop is no new word."""
    with open(FILE, encoding="utf-8") as file:
        encoder = token_output.PieceEncoder(file.read())
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces, joined: (learned.extend(pieces), learn(pieces, joined)))
    texts = ["The harbour, the", None, "", "\n", "The harbour.", "a\ttab <|endoftext|>", "an harbour!\n\n", "x harbour: 3.5, it's é. ..."]
    library = Tokenizer.from_file(FILE)
    wanted = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    assert [x.tolist() for x in encoder.encode_all(pa.array(texts, pa.string()))] == wanted
    assert [x.tolist() for x in encoder.encode_all(pa.array(texts, pa.string())[3:])] == wanted[3:]
    assert [x for x in learned if "harbour" in x] == [" harbour"]


def test_new_pieces_reach_the_tokenizer_in_small_groups(monkeypatch):
    monkeypatch.setattr(token_output, "LEARNED_TOGETHER", 7, raising=False)
    with open(FILE, encoding="utf-8") as file:
        encoder = token_output.PieceEncoder(file.read())
    sizes = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces, joined: (sizes.append(len(pieces)), learn(pieces, joined)))
    text = " ".join(f"wörd{k}" for k in range(50))
    assert encoder.encode(text).tolist() == Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    assert max(sizes) == 7


def test_idle_processes_forget_the_pieces(monkeypatch):
    """Tasks in a row share an encoder; later jobs find its memory free."""
    with open(FILE, encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(token_output, "IDLE_SECONDS", 60)
    with token_output.shared_encoder(definition) as encoder:
        held = weakref.ref(encoder)
    monkeypatch.setattr(token_output, "IDLE_SECONDS", 0.01)
    with token_output.shared_encoder(definition) as again:
        assert again is encoder
    del encoder, again
    token_output._idle.join(20)
    assert held() is None
