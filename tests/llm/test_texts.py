"""Operators on single documents, against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesync.llm import language, packing, personal_data, quality_rules, segments, token_counts
from lakesync.llm.packing_plan import plan_runs

ODD_TEXTS = [None, "", " ", "\n\t\r\n", "a", "A b  c d　e", "<|endoftext|> x <|endoftext|>y", "don't  stop\n\nnow ",
             "é́ ́x \x1c \x85 漢字 🙂", "12345 67.8 !?", "word " * 3000, "x" * 5000, "one two three one two three"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "kept out", 1) for i, text in enumerate(ODD_TEXTS)]
    # Repeated rows, a missing id, and columns named like those the operators make.
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "x", 2)], "doc_id long, text string, score string, length int")


def empty(documents):
    return documents.where("false")


def test_token_counts_equal_whole_text_encoding(documents, monkeypatch):
    path = segments.tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents, path, limit=100).collect()
    assert len(rows) == documents.count()
    by_id = {row["doc_id"]: row for row in rows}
    for i, text in enumerate(ODD_TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (by_id[i]["n_bytes"], by_id[i]["n_tokens"], by_id[i]["over_limit"]) == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(empty(documents), path).count() == 0
    monkeypatch.setattr(segments, "BLOCK_CHARS", 7)
    assert [sum(found) for found in segments.SegmentEncoder(path, len)([t or "" for t in ODD_TEXTS])] == [
        by_id[i]["n_tokens"] for i in range(len(ODD_TEXTS))]


def test_pieces_are_the_documents_ids_and_fill_sequences(documents):
    whole = Tokenizer.from_file(segments.tokenizer_path("byte_bpe_50k.json"))
    rows = packing.packed_pieces(documents).collect()
    found, places = defaultdict(list), defaultdict(list)
    for row in rows:
        found[row["doc_id"]].append(row)
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(ODD_TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted({(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found[i]})
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[2] for p in pieces[1:]] == [2048] * (len(pieces) - 1)
        end = 0
        for _, start, length, digest in pieces:
            assert start == end
            end += length
            assert digest == crc32(b"".join(n.to_bytes(4, "little") for n in ids[start:end]))
        assert end == len(ids)
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.packed_pieces(empty(documents)).count() == 0


def test_plan_holds_every_piece_in_few_sequences():
    counts = {n: 1 + n * 37 % 11 for n in range(1, 101)}
    runs = plan_runs(counts, 100)
    held = Counter()
    for lengths, copies in runs:
        assert sum(lengths) <= 100 and copies > 0
        for length in lengths:
            held[length] += copies
    assert held == counts
    total = sum(length * n for length, n in counts.items())
    assert sum(copies for _, copies in runs) <= 1.06 * total / 100
    assert plan_runs({}, 100) == []


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measurements_and_policies(spark, documents):
    more = spark.createDataFrame([(100, "a b c a b c a\nx # y\nx # y\n\n \nend", "", 0),
                                  (101, " ".join(f"word{i}" for i in range(60)), "", 0),
                                  (102, " ".join(f"word{i}" for i in range(60)) + " you Idiot", "", 0)], documents.schema)
    texts = {row["doc_id"]: row["text"] for row in documents.union(more).collect()}
    rows = quality_rules.ledger(documents.union(more)).withColumn("kept", quality_rules.passes("training-1")).collect()
    for row in rows:
        assert brute_quality(texts[row["doc_id"]]) == tuple(
            row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert kept[101] and not kept[102] and not kept[0]
    effects = {r["rule"]: (r["n_failed"], r["n_only"]) for r in
               quality_rules.ablation(quality_rules.ledger(more), "training-1").collect()}
    assert effects["insults"] == (1, 1)
    assert effects["few_words"][0] == 1
    assert quality_rules.ledger(empty(documents)).count() == 0


def test_languages_are_learned_from_other_documents(spark, documents):
    parts = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ung", "zu", "lich"], "cc": ["é", "oui", "tion", "eau"]}
    rows = []
    for i in range(240):
        lang = list(parts)[i % 3]
        words = ["".join(parts[lang][crc32(f"{i}.{j}.{k}".encode()) % 4] for k in range(3)) for j in range(12)]
        rows.append((i, " ".join(words), lang if i % 20 else None))
    rows += [(1000, None, "aa"), (1001, "12 !?", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(table).collect()}
    assert len(found) == len(rows)
    unseen = [i for i in range(240) if crc32(str(i).encode()) % 5 == 0]
    assert sum(found[i]["lang_pred"] == list(parts)[i % 3] for i in unseen) >= 0.95 * len(unseen)
    assert found[1000]["lang_pred"] == found[1001]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(table.where("false")).count() == 0
    # Without labels no language is known.
    assert {r["lang_pred"] for r in language.identify(table.where("lang IS NULL")).collect()} == {"und"}


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "mail a.b+c@d-e.co.uk, x@y @z.de a@b@c.de", "1.2.3.4.5 300.1.1.1 010.0.0.255",
             "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (988) 555-2485. Again: 988-555-2485 or 12345",
             "é +49 30 1234567 ä"]
    table = spark.createDataFrame([(i, t, "email") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table).collect()}
    base = {2: "email:5:20,email:34:40", 3: "ip:0:7,ip:20:31",
            4: "card:5:24", 5: "phone:5:22", 6: "phone:2:16"}
    for i in range(len(texts)):
        expected = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in personal_data.pattern_spans(texts[i] or ""))
        assert expected == base.get(i, "")
        assert found[i]["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert set(expected.split(",")) <= set(found[i]["spans"].split(","))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert clean[0] is None and clean[1] == "" and clean[6] == "é <phone> ä"
    assert personal_data.find_personal_data(table.where("false")).count() == 0


def test_numbers_beside_other_numbers_are_found(spark):
    # Made-up numbers; in each text no pattern finds anything.
    texts = {"see 2353820953013749 4550997810720808 there": "see 2353820953013749 <card> there",
             "2024 4111 1111 1111 1111 12/27": "2024 <card> 12/27",
             "call +1 (988) 555-2485 2024-05-01 now": "call <phone> 2024-05-01 now",
             "years 1990 1991 1992 1993 1994 2001 2002 2003 2004": None}
    assert not any(map(personal_data.pattern_spans, texts))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert clean == {i: expected or text for i, (text, expected) in enumerate(texts.items())}


def test_the_field_also_reads_texts_without_any_pattern():
    shapes = personal_data.np.full((personal_data.SHAPES, 5), -9.0)
    shapes[:, personal_data.OTHER] = 0
    shapes[personal_data.shape("988-555-2485")] = [-9, -9, -9, 0, -9]
    model = personal_data.FieldModel(shapes, personal_data.np.zeros((5, 5)), personal_data.np.zeros((5, 5)))
    assert personal_data.all_spans("call 988-555-2485 or 12", model) == ([], [(5, 3, 17)])


def test_repeats_written_with_spaces_are_one_span():
    # Made-up numbers; three digits alone look like a part of a phone number here.
    shapes = personal_data.np.log(personal_data.np.full((personal_data.SHAPES, 5), 0.2))
    shapes[personal_data.shape("100")] = personal_data.np.log([0.01, 0.01, 0.01, 0.96, 0.01])
    model = personal_data.FieldModel(shapes, 2 * personal_data.np.eye(5), 4 * personal_data.np.eye(5))
    text = "call +1 (988) 555-2485 or later 988 555 2485 today, not rows 100 200 300"
    base, spans = personal_data.all_spans(text, model)
    assert [text[a:b] for a, _, b in spans if (a, _, b) not in base] == ["988 555 2485"]


def test_similar_tokens_share_a_label():
    model = personal_data.FieldModel(*(x for x in (
        personal_data.np.log(personal_data.np.full((personal_data.SHAPES, 5), 0.2)),
        personal_data.np.zeros((5, 5)), 4 * personal_data.np.eye(5))))
    text = "call +1 988 5552485 and later 9885552485 but not 7771234567"
    base, spans = personal_data.all_spans(text, model)
    assert [text[a:b] for a, _, b in spans if (a, _, b) not in base] == ["9885552485"]


def test_very_long_blanks_and_digits_take_seconds(spark):
    start = time.perf_counter()
    table = spark.createDataFrame([(0, " " * 1_000_000), (1, "7" * 1_000_000)], "doc_id long, text string")
    whole = Tokenizer.from_file(segments.tokenizer_path("byte_bpe_50k.json"))
    lengths = {r["doc_id"]: r["n"] for r in packing.packed_pieces(table).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert lengths[0] == 1 + len(whole.encode(" " * 1_000_000, add_special_tokens=False).ids)
    assert {r["spans"] for r in personal_data.find_personal_data(table).collect()} == {""}
    assert time.perf_counter() - start < 60


def test_copies_take_one_place_among_the_texts_a_model_learns_from(spark, monkeypatch):
    monkeypatch.setattr(language, "FITTED_PER_LANGUAGE", 3)
    texts = ["same text"] * 50 + ["12 34"] * 50 + ["another one", "a third text"]
    table = spark.createDataFrame([(t, "aa") for t in texts] + [("ein satz", "bb"), (None, "bb"), ("x", None)], "text string, lang string")
    model = language.fit(table)
    assert model.languages == ["aa", "bb"] and model.landmarks.shape[1] == 4
