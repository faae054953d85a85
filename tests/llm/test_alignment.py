"""Alignment of two tokenizers against whole texts encoded at once, made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesync.llm import alignment
from lakesync.llm.byte_pairs import token_bytes
from lakesync.llm.segments import tokenizer_path

ODD_TEXTS = [None, "", " ", "  ", "\n\t\r\n", "a", "a ", " a", "A b  c d　e", "<|endoftext|> x <s>y</s>", "don't  stop\n\n now ",
             "x ▁y", "é́ \x1c \x00 漢字 \U0001F642", "12345 67.8 !? <0x41>", "word " * 3000, "x" * 5000]


def brute_links(text, library, pieces, token_sizes):
    """Groups and linked pairs of one text, from the ends of its tokens."""
    whole = (" " + (text or "")).encode()
    a = library.encode(whole.decode(), add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    names = [pieces.id_to_piece(i) for i in b]
    parts = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not text or b"".join(parts) != whole:
        return [], [], [], []
    ends = [[sum(sizes[:i + 1]) for i in range(len(sizes))] for sizes in ([token_sizes[i] for i in a], list(map(len, parts)))]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, side) if start < e <= end) for ids, side in zip((a, b), ends)))
        start = end
    at = {e: i for i, e in zip(b, ends[1])}
    return a, b, groups, [(i, at[e]) for i, e in zip(a, ends[0]) if e in at]


@pytest.mark.parametrize("run_links", [alignment.RUN_LINKS, 40])
def test_links_and_counts_equal_brute_force(spark, monkeypatch, run_links):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    library, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    sizes = list(map(len, token_bytes(paths[0])))
    rng = random.Random(4)
    words = ["the", "cat", "unbelievable", "Straße", "12", ",", "\n", "", "\t", "naïve", "xqz", "漢", "cats."]
    texts = [t[:600] if t else t for t in ODD_TEXTS] + [" ".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(60)]
    expected = [brute_links(text, library, pieces, sizes) for text in texts]
    counts = Counter(pair for *_, links in expected for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    found = {r["doc_id"]: r for r in alignment.align_documents(table, *paths).collect()}
    assert len(found) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(links)), texts[i]
        assert row["groups"] == ";".join(groups)
        assert (row["n_best"], row["count_sum"]) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    table = spark.createDataFrame([(1, "a cat"), (1, "a cat"), (None, "a cat"), (None, None)], "doc_id long, text string")
    found = alignment.align_documents(table, *paths).drop("groups").collect()
    assert Counter(map(tuple, found)) == {(1, 2, 2, 2, 2, 2, 6): 2, (None, 2, 2, 2, 2, 2, 6): 1, (None, 0, 0, 0, 0, 0, 0): 1}
    assert alignment.align_documents(table.where("false"), *paths).count() == 0
    assert alignment.align_documents(table.where("text IS NULL"), *paths).count() == 1
