"""Quality rules for documents: measured once, kept as failure bits, judged by policies."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources.folder import read_table

# Words of abuse; callers may give a list of their own.
INSULTS = [
    "arsehole", "asshole", "bastard", "bitch", "bullshit", "clown", "coward", "cretin", "cunt", "degenerate", "dickhead",
    "disgusting", "douchebag", "dumb", "dumbass", "fool", "freak", "fuck", "fucker", "fucking", "idiot", "idiotic",
    "idiots", "imbecile", "jackass", "jerk", "loser", "losers", "lowlife", "maggot", "moron", "moronic", "morons",
    "motherfucker", "nitwit", "pathetic", "pervert", "prick", "psycho", "scum", "scumbag", "shit", "shithead", "slut",
    "stupid", "trash", "twat", "vermin", "wanker", "whore", "worthless", "wretch"]

# Each rule's condition for failing, over the measurements. A rule's bit is its place in this
# list, so rules are only ever appended; a rule no policy uses any more keeps its place.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "5 * n_capital_words > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "insults": "n_insults > 0",
}
BASE = ["few_words", "repeated_words"]
# Named, dated sets of rules; a document is kept if it fails none of its policy's rules.
POLICIES = {
    "length-and-repetition-1": BASE,
    "training-1": list(RULES),
}


def let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it under ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


# Words covered by three-word windows that occur twice or more. Equal windows lie side by side
# once their hashes are sorted; each repeated window then adds the words up to the next one.
REPEATED_WORDS = let(
    "CASE WHEN size(words) > 3 THEN transform(sequence(0, size(words) - 3),"
    " i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END", "hashes",
    "CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE " + let(
        "array_sort(transform(hashes, (hash, i) -> struct(hash, i)))", "sorted",
        let("array_sort(transform(filter(sorted, (w, k) -> w.hash = get(sorted, k - 1).hash"
            " OR w.hash = get(sorted, k + 1).hash), w -> w.i))", "starts",
            "aggregate(transform(starts, (at, k) -> least(3, coalesce(get(starts, k + 1) - at, 3))),"
            " 0L, (total, n) -> total + n)")) + " END")


def measure(documents: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """The measurements that rules use, one row per document; a NULL text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", text.alias("text"), F.regexp_extract_all(
        text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (words.withColumn("lines", lines)
            .select("doc_id",
                    F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.expr(REPEATED_WORDS).alias("n_repeat_words"),
                    F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_words"),
                    F.regexp_count("text", F.lit(rf"(?i)\b(?:{'|'.join(map(re.escape, insults)) or '(?!)'})\b")).cast("long")
                    .alias("n_insults")))


def bits(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(documents: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """Measurements and ``failed``, a bit for each rule the document fails.

    Every rule runs once; policies are changed and compared on this table alone. Repeated rows
    repeat, other columns are left out, and an empty table gives an empty ledger.
    """
    failed = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(documents, insults).withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many fail it alone.

    ``n_only`` documents would be kept if the policy went without the rule.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", rules).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdict of the current training policy."""
    rows = ledger(read_table(spark, folder, "documents", "doc_id", "text"))
    base_failed = F.col("failed").bitwiseAND(F.lit(bits(BASE))) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), passes("training-1").alias("kept"),
                       "failed", "n_lines", "n_capital_words", "n_insults")
