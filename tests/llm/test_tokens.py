import os
import zlib

import numpy as np
import pytest

from barkit.llm import packing, sentence_pieces, storage, token_counts, token_files, token_ids
from tests.llm import texts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def library_ids(path, data):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in data]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_hold_every_id_once(spark):
    data = texts.rows()
    pieces = packing.pack(texts.table(spark), WORDS, length=64).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == place and p.offset + len(p.ids) // 4 <= 64
        place += len(p.ids) // 4
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id != 13:  # given twice
            found[p.doc_id] = found.get(p.doc_id, []) + np.frombuffer(p.ids, "<u4").tolist()
    wanted = {row[0]: ids + [2] for row, ids in zip(data, library_ids(WORDS, data)) if row[0] != 13}
    assert found == wanted
    assert packing.pack(texts.table(spark, []), WORDS).count() == 0


def test_curve_keeps_neighbours_close():
    side = np.arange(8) << (packing.BITS - 3)
    grid = np.stack(np.meshgrid(*[side] * packing.DIMENSIONS), -1).reshape(-1, packing.DIMENSIONS)
    path = grid[np.argsort(packing.hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == side[1]).all()


def test_files_give_back_all_ids(spark, scratch_dir):
    data = texts.rows()
    index = token_files.write_token_files(texts.table(spark), f"{scratch_dir}/files", WORDS, length=32)
    read = {(r.doc_id, checksum(np.frombuffer(r.ids, "<u4"))) for r in token_files.read_token_files(index).collect()}
    assert read == {(row[0], checksum(ids + [2])) for row, ids in zip(data, library_ids(WORDS, data))}
    order = [r.doc_id for r in index.orderBy("part", "first").collect()]
    assert order == sorted(order, key=lambda i: -1 if i is None else i)
    ids, mask = token_files.SequenceReader(index.where("doc_id = 16").first().file).row(0)
    assert len(ids) == len(mask) == 32
    assert token_files.write_token_files(texts.table(spark, []), f"{scratch_dir}/none", WORDS).count() == 0


def test_counts_equal_the_library(spark):
    data = texts.rows()
    found = [(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(texts.table(spark), BYTES).collect()]
    wanted = [(row[0], len((row[1] or "").encode()), len(ids)) for row, ids in zip(data, library_ids(BYTES, data))]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_counts_of_every_mix_of_endings():
    parts = ["", " ", "  ", "\n", "'s", "'l", "'ll", "x", "é", "12", "!?", "'", " '", "　", "<|endoftext|"]
    from tokenizers import Tokenizer

    tokenizer, machine = Tokenizer.from_file(BYTES), token_counts.machine(BYTES)
    mixes = [a + b + c for a in parts for b in parts for c in parts]
    raw = np.frombuffer("".join(mixes).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(m.encode()) for m in mixes])])
    assert machine.counts(raw, offsets).tolist() == [len(e.ids) for e in tokenizer.encode_batch(mixes, add_special_tokens=False)]


def test_sentence_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    data = texts.rows()
    library = SentencePieceProcessor(model_file=PIECES)
    coded = storage.stored(sentence_pieces.decode(sentence_pieces.encode(texts.table(spark), PIECES), PIECES), "test-pieces")
    for r in coded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert coded.count() == len(data)


def test_suffix_ranges_find_every_occurrence():
    text = np.frombuffer("abracadabra\0abra\0".encode("utf-32-le"), np.uint32)
    order = sentence_pieces.suffix_order(text, 4)
    pieces = ["a", "abra", "bra", "cad", "x"]
    table = np.zeros((len(pieces), 4), np.uint32)
    for row, piece in zip(table, pieces):
        row[: len(piece)] = [ord(c) for c in piece]
    low, high = sentence_pieces.occurrence_ranges(text, order, table, np.array([len(p) for p in pieces]))
    assert [sorted(order[a:b].tolist()) for a, b in zip(low, high)] == [[0, 3, 5, 7, 10, 12, 15], [0, 7, 12], [1, 8, 13], [4], []]


def test_a_tokenizer_that_keeps_blanks_is_refused():
    from barkit.llm import token_ids

    with pytest.raises(ValueError):
        token_ids.WordEncoder(BYTES)


def test_decoding_beside_encoding_gives_the_same(spark):
    docs = texts.table(spark)
    apart = sentence_pieces.decode(sentence_pieces.encode(docs, PIECES), PIECES)
    assert sorted(map(repr, sentence_pieces.encode(docs, PIECES, decoded=True).collect())) == sorted(map(repr, apart.collect()))


def test_new_words_are_encoded_a_bounded_number_at_a_time(monkeypatch):
    encoder, calls = token_ids.WordEncoder(WORDS), []
    library = encoder.library_ids
    monkeypatch.setattr(encoder, "library_ids", lambda words: calls.append(len(words)) or library(words))
    text = " ".join(f"n{i}" for i in range(25_000))
    ids, _ = encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert ids.tolist() == library_ids(WORDS, [(0, text)])[0]
    assert sum(calls) == 25_000 and max(calls) <= 10_000
