"""Finding benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.key_bitmap import key_bitmap, may_hold
from lakesync.llm.word_hashes import hashed_words, windows
from lakesync.sources.folder import read_table

WINDOW_TOKENS = 8
# Shorter questions are too common to be told from ordinary text.
LEAST_TOKENS = 5
# Part of a window's tokens that must be words of the text and no placeholders, to match with other values.
LEAST_LITERAL = 0.5
# Part of a question's windows that a document must hold.
COVERAGE = 0.5
UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years"
         " percent dollars euros usd eur meters metres miles feet inches grams kilograms liters litres").split()

# Tokens are runs of letters and digits; any byte of a non-ASCII character counts as a letter.
TOKEN_BYTES = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    TOKEN_BYTES[_first:_last + 1] = True
NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))
UNIT_HASHES = np.sort([words[0] for _, _, words, _, _ in hashed_words(UNITS, TOKEN_BYTES)])


def template(data: bytes, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with placeholders for numbers, names and units, and which ones they are.

    A unit follows a number. A name starts with a capital, goes on in lower case and doesn't
    start a sentence.
    """
    if not len(words):
        return words, np.zeros(0, bool)
    text = np.frombuffer(data, np.uint8)
    digits = np.concatenate([[0], np.cumsum((text >= 48) & (text <= 57))])
    number = digits[stops] - digits[starts] == stops - starts
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & np.isin(words, UNIT_HASHES)
    ends = np.concatenate([[0], np.cumsum(np.isin(text, np.frombuffer(b".!?:\n\"", np.uint8)))])
    inside = np.concatenate([[False], ends[starts[1:]] == ends[stops[:-1]]])
    second = text[np.minimum(starts + 1, len(text) - 1)]
    name = inside & (text[starts] >= 65) & (text[starts] <= 90) & (stops - starts > 1) & (second >= 97)
    tokens = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words)))
    return tokens, number | unit | name


def first_readings(data: bytes, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[np.uint64]:
    """The placeholders that a text's first word may become where the text follows another."""
    first = data[int(starts[0]):int(stops[0])]
    name = len(first) > 1 and 65 <= first[0] <= 90 and first[1] >= 97
    return [NAME] * name + [UNIT] * bool(np.isin(words[0], UNIT_HASHES))


def template_windows(table: DataFrame, key: str, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Windows of each text: ``key`` (their hash), ``place`` and the values in their ``slots``.

    A window with placeholders also comes with the hash of its own words, without slots. Where
    placeholders prevail, that is its only one, and it is not ``free`` to have other values.
    With ``wanted``, only windows that may be in that bitmap; without, the first window also
    comes as it reads after other text.
    """
    shared = table.sparkSession.sparkContext.broadcast(wanted)

    @F.pandas_udf("key array<long>, place array<long>, slots array<array<long>>, free array<boolean>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, data, words, starts, stops in hashed_words(texts.tolist(), TOKEN_BYTES):
            tokens, replaced = template(data, words, starts, stops)
            keys, places, slots, frees = [], [], [], []
            literal = np.concatenate([[0], np.cumsum(~replaced)])
            for size in sizes:
                if len(tokens) < size:
                    continue
                n_literal = literal[size:] - literal[:-size]
                free = n_literal >= LEAST_LITERAL * size
                for hashed, ok, valued in ((tokens, free, True), (words, n_literal < size, False)):
                    found = windows(hashed, size)
                    if shared.value is not None:
                        ok = ok & may_hold(shared.value, found)
                    at = np.flatnonzero(ok)
                    keys += found[at].view("int64").tolist()
                    places += at.tolist()
                    slots += [words[i:i + size][replaced[i:i + size]].view("int64").tolist() if valued else [] for i in at]
                    frees += free[at].tolist()
                if shared.value is None and not replaced[0] and n_literal[0] - 1 >= LEAST_LITERAL * size:
                    for first in first_readings(data, words, starts, stops):
                        keys += windows(np.concatenate([[first], tokens[1:size]]), size).view("int64").tolist()
                        places.append(0)
                        slots.append(words[:size][np.concatenate([[True], replaced[1:size]])].view("int64").tolist())
                        frees.append(True)
            rows.append((keys, places, slots, frees))
        return pd.DataFrame(rows, columns=["key", "place", "slots", "free"])

    return (table.select(key, cut("text").alias("cut"))
            .select(key, F.inline(F.arrays_zip("cut.key", "cut.place", "cut.slots", "cut.free"))
                    .alias("key", "place", "slots", "free")))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` of each document that holds a benchmark question.

    Texts become templates: numbers, names and units are replaced by typed placeholders.
    Windows of a question's template meet equal windows of documents in a hash join. Windows
    at one distance belong to one copy of the question; there, each value of a slot must
    always stand for the same value (``3`` may become ``7``, but then everywhere). A question
    is leaked where such copies hold at least ``COVERAGE`` of its windows. Windows made mostly of
    placeholders only match word for word; copies may hold that part of all windows or of the
    others. ``coverage`` is the larger part, and ``changed`` tells whether any slot has another
    value.

    NULL texts and questions under ``LEAST_TOKENS`` tokens match nothing. Rows that share a
    doc_id (or have none) count as one document, and repeated rows count once. Other columns
    are ignored, and an empty table on either side gives an empty result.
    """
    tokens = F.pandas_udf(lambda texts: pd.Series([len(w) for _, _, w, _, _ in hashed_words(texts.tolist(), TOKEN_BYTES)]),
                          "long")
    items = (benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
             .withColumn("size", F.least(tokens("text"), F.lit(WINDOW_TOKENS))).where(F.col("size") >= LEAST_TOKENS))
    # At most one size for each length up to the full window.
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    questions = template_windows(items.where(F.col("size") == WINDOW_TOKENS), "item_id", [WINDOW_TOKENS], None)
    for size in sizes:
        if size < WINDOW_TOKENS:
            questions = questions.union(template_windows(items.where(F.col("size") == size), "item_id", [size], None))
    questions = questions.withColumnsRenamed({"place": "item_place", "slots": "item_slots"})
    free_place = F.when(F.col("free"), F.col("item_place"))
    totals = questions.groupBy("item_id").agg(F.count_distinct("item_place").alias("n_windows"),
                                              F.count_distinct(free_place).alias("n_free"))

    found = template_windows(documents, "doc_id", sizes, key_bitmap(questions)).drop("free").join(questions, "key")
    copies = (found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("distance"))
              .agg(F.collect_set("item_place").alias("places"), F.collect_set(free_place).alias("free_places"),
                   F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values")))
    consistent = F.size(F.array_distinct("values.item_slots")) == F.size("values")

    def part(places: str, total: str) -> Column:
        return F.try_divide(F.size(F.array_distinct(F.flatten(places))), F.col(total))

    return (copies.where(consistent).groupBy("doc_id", "item_id")
            .agg(F.collect_list("places").alias("places"), F.collect_list("free_places").alias("free_places"),
                 F.max(F.exists("values", lambda v: v["item_slots"] != v["slots"])).alias("changed"))
            .join(totals, "item_id")
            .withColumn("coverage", F.greatest(part("places", "n_windows"), part("free_places", "n_free")))
            .where(F.col("coverage") >= COVERAGE).select("doc_id", "item_id", "coverage", "changed"))


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a question of the benchmark, with the question."""
    return find_leaks(read_table(spark, folder, "documents", "doc_id", "text"),
                      read_table(spark, folder, "benchmark", "item_id", "text"))
