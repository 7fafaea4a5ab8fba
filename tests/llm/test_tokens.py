import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costline.llm.packing import balance, pack_documents, packed_documents, sequence_lengths
from costline.llm.token_store import TokenReader, encode, read_tokens, write_tokens
from costline.llm.tokens import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_equal_whole_text_encoding(tokenizer_dir, spark, sf_small, odd_texts, name):
    path = os.path.join(tokenizer_dir, name)
    plain, encoder = Tokenizer.from_file(path), TextEncoder(path, max_pieces=500)
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for text in [*texts, *odd_texts, "a <|endoftext|> b", "a ́b c", "x  y", "don' t"]:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_that_normalise_to_accents(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    plain, encoder = Tokenizer.from_file(path), TextEncoder(path)
    texts = ["TÜRKİYE CUMHURİYETİ.", "হয়, এবং", "हक़.", "ক্ষয়। হয়,"]
    rng = np.random.default_rng(4)
    letters = list("aEİıßŉǰΐřẖẗ҃é" "য়ড়ঢ়क़ख़ग़ड़שׁנּﬁŀĳ가각ำຳ한ᄀ１①½ªºₐ") + ["\u09df", "\u0958", "\u0301", "\u0307", "\u09bc", "\u0e33"]
    texts += ["".join(rng.choice([*letters, *" .,!?)(-'\"।"], rng.integers(1, 30))) for _ in range(5000)]
    wrong = [t for t in texts if np.frombuffer(encoder.encode(t), "<u4").tolist() != plain.encode(t, add_special_tokens=False).ids]
    assert not wrong, (len(wrong), wrong[:5])


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], None])
def test_codes_give_any_token(values):
    rng = np.random.default_rng(1)
    ids = np.array(values if values is not None else rng.choice([3, 300, 70_000, 2**31], 3000), np.uint32)
    reader = TokenReader(encode(ids))
    assert reader.all().tolist() == ids.tolist()
    assert [reader[i] for i in range(len(ids))] == ids.tolist()
    with pytest.raises(IndexError):
        reader[len(ids)]


def test_written_tokens_read_back_in_order(spark, tokenizer_dir, odd_texts, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(odd_texts)][::-1], "doc_id long, text string, start int")
    write_tokens(docs.repartition(3), path, 0, str(tmp_path / "t"), block_tokens=100)
    got = sorted(read_tokens(spark, str(tmp_path / "t")).collect())
    plain, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(got, enumerate(odd_texts), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (3 * i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    write_tokens(docs, path, 0, str(tmp_path / "t"))
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0
    assert pack_documents(docs, path, 2).count() == 0


def test_balance_fills_every_sequence_and_evens_cost():
    lengths = np.random.default_rng(2).integers(1, 4096, 500).tolist()
    rooms = sequence_lengths(sum(lengths), 4096)
    assert rooms.sum() == sum(lengths) and all(r == 4096 or r & (r - 1) == 0 for r in rooms)
    pieces = balance(lengths, rooms)
    used, covered = np.zeros(len(rooms), int), defaultdict(int)
    for document, start, length, sequence in pieces:
        assert start == covered[document] and length > 0
        covered[document] += length
        used[sequence] += length
    assert used.tolist() == rooms.tolist()
    assert [covered[i] for i in range(len(lengths))] == lengths


def check_pieces(rows, want):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in want.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        total = sum(r.length for r in pieces)
        assert total == pieces[0].sequence_length and (total == 4096 or total & (total - 1) == 0)


def test_every_token_is_packed_once(spark, tokenizer_dir, sf_small):
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    want = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs}
    check_pieces(packed_documents(spark, sf_small).collect(), want)
