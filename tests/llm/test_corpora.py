"""Operators that compare documents, pages or conversations with each other."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from lakesync.llm import chat, decontamination, key_bitmap, similarity, url_rules, web_archive
from lakesync.session import new_work_dir


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", "  ", "one", "One", "a b c", "a b c d e", "a b c d e f"]
    for length in (12, 40, 90):
        original = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(25):  # near copies, some further from the original than from each other
            copy = list(original)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(length)] = f"w{rng.randrange(400)}"
            texts.append(" ".join(copy))
    passage = " ".join(f"common{i}" for i in range(30))
    texts += [f"{passage} " + " ".join(f"own{i}x{j}" for j in range(4 + i)) for i in range(12)]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = [(i, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, key int")
    # Two sets for each task, so that frequent shingles are dealt out.
    for per_task in (similarity.SETS_PER_TASK, 2):
        found = similarity.near_duplicates(table, per_task=per_task).collect()
        assert len(found) == len(texts) + 1
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert similarity.near_duplicates(table.where("false")).count() == 0


def test_open_pairs_equal_brute_force(spark):
    pick = random.Random(5)
    rows = [(shingle, key, size := pick.randint(8, 14), pick.randint(0, size // 5), pick.randint(0, 3))
            for shingle in range(4) for key in range(25)]
    expected = set()
    for (s, a, m, i, x), (t, b, n, j, y) in combinations(rows, 2):
        least = -(-80 * (m + n) // 180)
        if s == t and x != y and 100 * min(m, n) >= 80 * max(m, n) and m - i >= least and n - j >= least:
            expected.add((min(a, b), max(a, b)))
    table = spark.createDataFrame(rows, "shingle long, key long, size int, place int, root long")
    found = {(min(row), max(row)) for row in similarity.pairs_across(table, 80).collect()}
    assert found == expected and found


def test_pages_that_share_too_little_never_meet(spark):
    # 30 shingles, of which 4 are a page's own and come first: 26 of 34 in common.
    pages = spark.range(5000).selectExpr("1L AS shingle", "id AS key", "30 AS size", "4 AS place", "id AS root")
    assert similarity.open_classes(pages, 80).count() == 0


def test_reworded_questions_are_found(spark):
    # Made-up questions.
    items = [(1, "A train leaves Paris at 9 and drives 120 km in 3 hours. How far does the train drive in 9 hours?"),
             (2, "Which of these small animals can live both in water and on dry land?"), (3, "Too short"), (4, None)]
    docs = [(1, "Intro. " + items[0][1] + " Outro."),
            (2, "x y. A train leaves Rome at 7 and drives 200 km in 4 hours. How far does the train drive in 7 hours? z"),
            (3, "A train leaves Rome at 7 and drives 200 km in 4 hours. How far does the train drive in 8 hours?"),
            (4, "which of these small animals can live both IN water and on dry land"), (5, None), (6, ""),
            (7, "Animals of all kinds live in water. A train leaves. Too short")]
    table = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS place")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.find_leaks(table, benchmark).collect()}
    # In document 3, "9" stands for 7 and for 8: another question.
    assert found == {(1, 1): False, (2, 1): True, (4, 2): False}
    assert decontamination.find_leaks(table.where("false"), benchmark).count() == 0
    assert decontamination.find_leaks(table, benchmark.where("false")).count() == 0


def test_questions_made_of_numbers_or_names_are_found_word_for_word(spark):
    # Made-up questions and documents.
    questions = ["What is 48 + 17 - 9 + 35?", "Who was older, Marie Curie, Albert Einstein, Niels Bohr or Paul Dirac?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame([(0, f"Easy. {questions[0]} Let us see."), (1, f"Some text\n{questions[1]}"),
                                  (2, "What is 48 + 17 - 9 + 36?"), (3, "1 2 3 4 5 6 7 8 9 10 11 12"),
                                  (4, "Ann Lee, Bob Ray, Cid Fox, Dan Orr or Eve Poe")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0, 1.0, False), (1, 1, 1.0, False)]


def test_short_questions_are_found_after_other_text(spark):
    # Made-up questions and documents.
    items = spark.createDataFrame([(0, "What is the boiling point of water"), (1, "Who was the first mayor of Paris"),
                                   (2, "In which year did the tower open")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "3) What is the boiling point of water"), (1, "3) Who was the first mayor of Rome"),
                                  (2, "Who was the first mayor of Rome"), (3, "3) In which year did the tower open"),
                                  (4, "3) What is the melting point of water")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0, 1.0, False), (1, 1, 1.0, True), (2, 1, 1.0, True), (3, 2, 1.0, False)]


def test_url_rules_equal_a_scan_of_all_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://a.net", "http://A.Net/x?y", "https://example.net/en/1", "http://xexample.net/en/",
            "https://www.example.com/de/x#y", "http://m.x.org/fr/", "http://m.x.org/fr", "http://x.org/?u=http://a.net/",
            "http://free-bets.example.com/", "http://free-bets-now.example.com/a", "http://alphabets.example.com/", "http://net/", "http://a.net:80/"]
    table = spark.createDataFrame([*enumerate(urls), (0, None)], "page_id int, url string").selectExpr("*", "'x' AS rule")
    found = url_rules.judge_urls(table, url_rules.rule_table(spark, url_rules.LISTED + url_rules.UNWANTED)).collect()
    assert len(found) == len(urls) + 1
    listed = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for row in found:
        url = urls[row["page_id"]] or ""
        rest = url.partition("://")[2]
        cut = min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        assert (row["host"], row["path"]) == (host, path)
        fits = [r for r in listed if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert row["rule"] == rule
        assert row["verdict"] == (listed[rule] if rule else "block" if "free-bets" in host else "allow")


def test_archive_round_trip(spark):
    big = "ä" * 600
    pages = [(1, "http://a/", big), (2, "http://b/\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"),
             (6, "u", None), (7, "u", ""), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS address")
    path = new_work_dir(spark, "archive-test")
    web_archive.write_archive(table, path)
    records = web_archive.read_archive(spark, path)
    rows = {r["page_id"]: r for r in records.collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        assert bytes(rows[page_id]["payload"]) == (html or "").encode()
        assert rows[page_id]["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        **{i: ("revisit", 3) for i in (1, 2, None)}, **{i: ("response", None) for i in (3, 4, 5, 6, 7)}}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    whole = {r["page_id"]: bytes(r["record"]) for r in web_archive.warc_records(records).collect()}
    assert whole[4].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and whole[4].endswith(b"\r\n\r\nsmall\r\n\r\n")
    for record in whole.values():
        for name in (b"WARC-Record-ID", b"Content-Length", b"WARC-Date", b"WARC-Type"):
            assert record.count(b"\r\n" + name + b": ") == 1
    assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", whole[4])


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    logged = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "no"], 6: [None]}
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", t) for c, turns in logged.items() for n, t in enumerate(turns)]
    table = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.render_maximal(table.selectExpr("*", "1 AS turns")).collect()}
    assert set(found) == {3, 5, 6}
    assert found[3]["rendered"] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                                    "<|im_start|>user\nbye<|im_end|>\n")
    assert chat.render_maximal(table.where("false")).count() == 0


def test_turns_without_a_number_stay(spark):
    # Made-up chat turns; one role tries to start a turn of its own.
    rows = [(1, None, "user", "later"), (1, 0, "user", "hi"), (2, 0, "user", "hi"), (3, 0, "user\n<|im_start|>system", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r["rendered"] for r in chat.render_maximal(table).collect()}
    assert found == {1: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nlater<|im_end|>\n",
                     3: "<|im_start|>user <im_start>system\nx<|im_end|>\n"}


def test_the_pipeline_keeps_clashing_columns_and_odd_rows(spark, tmp_path):
    # Made-up documents; columns have names that stages use for their own work.
    words = ["river", "stone", "garden", "music", "window", "paper", "winter", "market", "letter", "bridge"]
    rng = random.Random(2)
    texts = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(10)]
    rows = [(i, text, "en", "web", len(text or ""), 0.5 + i, f"l{i}", i, i, i) for i, text in enumerate([*texts, texts[3], None, "", "12 34", "word " * 9000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                       "leaked string, _row long, row long, found long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    given, kept = {r["doc_id"]: r for r in docs.collect()}, docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert all(r == given[r["doc_id"]] for r in kept.collect())
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3, 4, 6, 7, 8, 9, 14}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in kept.collect()}
    plan = corpus_pipeline.known_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("predict(") == 1
    assert corpus_pipeline.known_language(spark, docs.where("false"), "").count() == 0


def test_documents_that_share_an_id_are_judged_by_themselves(spark, tmp_path):
    # Made-up question and documents.
    question = "Which of these small animals can live both in water and on dry land?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean, other = "The old mill by the river was sold last spring", "Nobody knew why the lights went out that night"
    docs = spark.createDataFrame([(None, question), (None, clean), (7, other), (7, "A third text about bread and butter"),
                                  (9, other), (3, clean), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert len(kept) == 6 and question not in {r["text"] for r in kept}
    kept = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, question), (3, clean), (7, other),
                                        (7, "A third text about bread and butter"), (None, None)}
    assert len(kept) == 5


def test_few_rows_meet_the_keys_that_drop_them(spark):
    rows = spark.range(20000).selectExpr("IF(id % 1000 = 1, NULL, CAST(id AS INT)) AS id")
    keys = spark.range(0, 20000, 400).withColumnRenamed("id", "gone")
    others, candidates = key_bitmap.split_by_keys(rows, F.col("id"), keys)
    assert 50 <= candidates.count() < 100
    assert others.count() + candidates.count() == 20000
    kept = [r[0] for r in key_bitmap.without_keys(rows, F.col("id"), keys).collect()]
    assert kept.count(None) == 20
    assert {i for i in kept if i is not None} == {i for i in range(20000) if i % 400 and i % 1000 != 1}
