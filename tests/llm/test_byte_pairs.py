"""Byte-pair encoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
from tokenizers import Tokenizer

from lakesync.llm import byte_pairs
from lakesync.llm.segments import tokenizer_path

ODD_TEXTS = [None, "", " ", "\n\t\r\n", "a", "A b  c d　e", "<|endoftext|> x <|endoftext|>y", "<|endoftext|", "don't  stop\n\nnow ",
             "é́ ́x \x1c \x85 漢字 🙂", "12345 67.8 !?", "word " * 3000, "x" * 5000, " \x00 �՘࢏"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    letters = "aeinst AEN  \n\t'.,!0159éß漢🙂  <|>"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(500)]
    rows = [(i, text, "kept out") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4], (None, "no id", "x")], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_documents(table, path)
    found = encoded.select("*", byte_pairs.decode(encoded["ids"], path).alias("decoded")).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = (texts[row["doc_id"]] if row["doc_id"] is not None else "no id") or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert bytes(row["ids"]) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == text
    assert byte_pairs.encode_documents(table.where("false"), path).count() == 0
    trips = table.select("doc_id", byte_pairs.round_trip(table["text"], path).alias("trip")).select("doc_id", "trip.*")
    assert sorted(map(str, trips.collect())) == sorted(map(str, (
        encoded.select("*", byte_pairs.decode(encoded["ids"], path).alias("decoded")).collect())))


def test_cut_characters_decode_like_the_library(spark, path):
    library = Tokenizer.from_file(path)
    ids = library.encode("漢字🙂é", add_special_tokens=False).ids
    cut = [ids[:n] for n in range(len(ids) + 1)] + [ids[n:] for n in range(len(ids))]
    table = spark.createDataFrame([(i, b"".join(n.to_bytes(4, "little") for n in part)) for i, part in enumerate(cut)] + [(-1, None)],
                                  "i long, ids binary")
    found = dict(table.select("i", byte_pairs.decode(table["ids"], path)).collect())
    assert found.pop(-1) is None
    assert found == {i: library.decode(part, skip_special_tokens=False) for i, part in enumerate(cut)}


def test_merges_are_made_leftmost_lowest_rank_first():
    rng = random.Random(5)
    for _ in range(300):
        pairs = list({(rng.randrange(6), rng.randrange(6)) for _ in range(10)})
        rules = [(a, b, rng.randrange(3, 9)) for a, b in pairs]
        symbols = [rng.randrange(4) for _ in range(rng.randrange(12))]
        expected = list(symbols)
        while True:
            ranks = [(pairs.index(p), i) for i, p in enumerate(zip(expected, expected[1:])) if p in pairs]
            if not ranks:
                break
            rank, i = min(ranks)
            expected[i:i + 2] = [rules[rank][2]]
        merges = byte_pairs.Merges(rules)
        assert merges.apply(symbols) == expected
        together = byte_pairs.np.full((3, 16), -1)
        together[::2, :len(symbols)] = symbols
        merges.apply_to_all(together)
        assert [[i for i in row if i >= 0] for row in together.tolist()] == [expected, [], expected]


def test_very_long_words_and_blanks_take_seconds(path):
    start = time.perf_counter()
    encoder = byte_pairs.BytePairEncoder(path)
    library = Tokenizer.from_file(path)
    for text in (" " * 1_000_000, "ab" * 300_000):
        ids = b"".join(n.to_bytes(4, "little") for n in library.encode(text, add_special_tokens=False).ids)
        assert hashlib.sha256(b"".join(next(encoder([text])))).digest() == hashlib.sha256(ids).digest()
    assert time.perf_counter() - start < 60
