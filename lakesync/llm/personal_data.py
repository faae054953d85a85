"""Personal data in documents: exact patterns, extended by a conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form. The
field then labels every other token with a digit or an ``@``. It is a skip-chain: neighbours
share a potential, and so do repeated or similar tokens anywhere in a document. What a pattern
found once is thereby also found where it is written in another way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources.folder import read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
Span = tuple[int, int, int]  # start, kind, end

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s@0-9]*[@0-9]\S*")
HAS_DIGIT = re.compile("[0-9]")
HAS_LETTER = re.compile(r"[^\W\d_]")
# Cards and phones inside a longer run of numbers. Cards written in groups start as issued ones do.
CARD_PARTS = [re.compile(rf"(?<![0-9])(?=({form})(?![0-9]))") for form in (
    "[0-9]{12,19}", r"(?=[3-6]|2[2-7])[0-9]{4}(?:[\x20-][0-9]{4}){3}",
    r"6[0-9]{3}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}", r"3[0-9]{3}[\x20-][0-9]{6}[\x20-][0-9]{4,5}")]
PHONE_PART = re.compile(r"\+[0-9](?:[\x20().-]*[0-9]){8,14}(?=[).-]*[\x20(])")

# Token shapes are hashed to this many classes, so the model has a fixed size.
SHAPES = 1 << 12
# Probability from which a token is reported, and digits that its whole number must have.
CERTAIN = 0.9
LEAST_DIGITS = 6
# Digits at the end of a number by which its repeats are known.
END_DIGITS = 7
ROUNDS = 30


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found at their ``@``."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans in their usual form; kinds may overlap each other."""
    spans = [(start, 0, end) for start, end in emails(text)]
    if HAS_DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
                  if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def parted_spans(text: str) -> list[Span]:
    """Cards and phones that a pattern took together with their neighbours, and so for no number."""
    if not HAS_DIGIT.search(text):
        return []
    spans = [(m.start() + part.start(1), 2, m.start() + part.end(1)) for m in CARD.finditer(text)
             if len(d := digits_of(m[0])) > 12 and not (len(d) <= 19 and luhn(d))
             for form in CARD_PARTS for part in form.finditer(m[0]) if luhn(digits_of(part[1]))]
    return spans + [(m.start(), 3, m.start() + part.end()) for m in PHONE.finditer(text)
                    if len(digits_of(m[0])) > 15 and (part := PHONE_PART.match(m[0]))]


class Field(NamedTuple):
    """One document's tokens with their observed labels and the edges between them."""

    places: list[tuple[int, int]]
    shapes: np.ndarray
    labels: np.ndarray
    neighbours: list[tuple[int, int]]
    similar: list[tuple[int, int]]


def shape(token: str) -> int:
    """A token's form: lengths of digit runs, letters as one sign, and a card's check sum.

    Tokens with letters (odd) never share a class with plain numbers (even).
    """
    form = re.sub(r"[^\W\d_]+", "a", token)
    form = re.sub("[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", form)
    digits = digits_of(token)
    hashed = crc32(f"{form}{12 <= len(digits) <= 19 and luhn(digits)}".encode())
    return hashed % (SHAPES // 2) * 2 + bool(HAS_LETTER.search(token))


def build_field(text: str, spans: list[Span]) -> Field:
    places, shapes, labels, neighbours, similar = [], [], [], [], []
    last: dict[str, int] = {}
    at, run = 0, ""
    for match in TOKEN.finditer(text):
        token = match[0].strip(".,;:!?()[]\"'") or match[0]
        start = match.start() + match[0].index(token)
        end = start + len(token)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        label = next((kind for first, kind, stop in spans[at:at + len(KINDS)] if first < end and stop > start), OTHER)
        node = len(places)
        digits = digits_of(token)
        if places and not text[places[-1][1]:start].strip(" ()-."):
            neighbours.append((node - 1, node))
        else:
            run = ""
        # A number written with spaces ends like its repeats, though none of its tokens does.
        run = (run + digits)[-END_DIGITS:]
        keys = {digits[-END_DIGITS:] if len(digits) >= LEAST_DIGITS and "@" not in token else token.lower()}
        if len(run) == END_DIGITS and digits and "@" not in token:
            keys.add(run)
        similar += [(other, node) for other in sorted({last[key] for key in keys if key in last})]
        last.update(dict.fromkeys(keys, node))
        places.append((start, end))
        shapes.append(shape(token))
        labels.append(label)
    return Field(places, np.array(shapes, int), np.array(labels, int), neighbours, similar)


class FieldModel(NamedTuple):
    """Log potentials of labels by shape, between neighbours and between similar tokens."""

    shapes: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray


def fit(documents: DataFrame) -> FieldModel:
    """Learn the potentials from the labels that the patterns give in all documents.

    Tasks count labels by shape and pairs of labels by edge; only these sums (a fixed number
    of cells) reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                field = build_field(text, sorted(pattern_spans(text) + parted_spans(text)))
                seen.update(("shape", s, k) for s, k in zip(field.shapes.tolist(), field.labels.tolist()))
                for name, edges in (("neighbours", field.neighbours), ("similar", field.similar)):
                    seen.update((name, int(field.labels[a]), int(field.labels[b])) for a, b in edges)
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["part", "a", "b", "n"])

    rows = (documents.where("text RLIKE '[0-9@]'").select("text")
            .mapInPandas(count, "part string, a int, b int, n long")
            .groupBy("part", "a", "b").agg(F.sum("n").alias("n")).collect())
    labels = len(KINDS) + 1
    counts = {"shape": np.zeros((SHAPES, labels)), "neighbours": np.zeros((labels, labels)),
              "similar": np.zeros((labels, labels))}
    for row in rows:
        counts[row["part"]][row["a"], row["b"]] += row["n"]
    share = (counts["shape"].sum(axis=0) + 1) / (counts["shape"].sum() + labels)
    unary = np.log((counts["shape"] + share) / (counts["shape"].sum(axis=1, keepdims=True) + 1))

    def pairwise(seen: np.ndarray) -> np.ndarray:
        # How much more often two labels meet than they would by chance.
        together = (seen + seen.T + np.outer(share, share) + np.eye(labels)) / (2 * seen.sum() + 1 + labels)
        alone = together.sum(axis=1)
        return np.clip(np.log(together / np.outer(alone, alone)), -4, 4)

    return FieldModel(unary, pairwise(counts["neighbours"]), pairwise(counts["similar"]))


def marginals(field: Field, model: FieldModel) -> np.ndarray:
    """Label probabilities of each token by loopy sum-product message passing.

    Tokens inside a pattern's span keep its label.
    """
    unary = model.shapes[field.shapes].copy()
    seen = field.labels != OTHER
    unary[seen] = -50
    unary[seen, field.labels[seen]] = 0
    edges = np.array(field.neighbours + field.similar, int).reshape(-1, 2)
    tables = np.concatenate([np.repeat(model.neighbours[None], len(field.neighbours), axis=0),
                             np.repeat(model.similar[None], len(field.similar), axis=0)])
    # Each edge in both directions; the message of one is left out of the other.
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    belief = unary
    for _ in range(ROUNDS if len(edges) else 0):
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1)[:, None]
        change = np.abs(sent - messages).max()
        messages = (messages + sent) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        if change < 1e-3:
            break
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])


def added_spans(text: str, field: Field, chance: np.ndarray, known: list[Span]) -> list[Span]:
    """What the field finds beside the ``known`` spans.

    Neighbouring tokens are one number if together they repeat the end of a known one; short
    tokens count only so, since their shape is that of any small number.
    """
    ends = {digits[-END_DIGITS:]: digits for start, kind, end in known
            if kind in (2, 3) and (digits := digits_of(text[start:end]))}
    joined = {b for _, b in field.neighbours}
    sure = (field.labels == OTHER) & (chance[:, :OTHER].max(axis=1) >= CERTAIN)
    kinds = np.where(sure, chance[:, :OTHER].argmax(axis=1), OTHER).tolist()
    tokens = [digits_of(text[start:end]) for start, end in field.places]
    spans: list[Span] = []
    for i, (start, end) in enumerate(field.places):
        if kinds[i] == OTHER:
            continue
        first, number, email = i, tokens[i], "@" in text[start:end]
        while not email and first in joined and kinds[first - 1] == kinds[i]:
            longer = tokens[first - 1] + number
            # Past the common end, a token belongs to the number only if it goes on like the known one.
            if len(number) >= END_DIGITS and not ends.get(number[-END_DIGITS:], "").endswith(longer[-len(number) - 1:]):
                break
            first, number = first - 1, longer
        if not email and number[-END_DIGITS:] in ends:
            start = field.places[first][0]
        elif len(tokens[i]) < LEAST_DIGITS and not email:
            continue
        while spans and spans[-1][0] >= start:
            spans.pop()
        spans.append((start, kinds[i], end))
    return spans


def all_spans(text: str, model: FieldModel) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with parted numbers and what the field adds."""
    found = pattern_spans(text)
    if "@" not in text and not HAS_DIGIT.search(text):
        return found, found
    known = sorted(found + parted_spans(text))
    field = build_field(text, known)
    if (field.labels != OTHER).all():
        return found, known
    return found, sorted(known + added_spans(text, field, marginals(field, model), known))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def annotate(text: Column, model: FieldModel) -> Column:
    """``base`` and ``spans`` of each text as ``kind:start:end`` lists, in characters."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("base string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(map(listed, all_spans(text, shared.value))) for text in texts],
                            columns=["base", "spans"])

    return find(F.coalesce(text, F.lit("")))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span replaced by its kind, like ``<email>``; NULL stays NULL.

    Of overlapping spans, the one that starts first names the whole stretch.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents))

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            parts, free, open_end = [], 0, 0
            for start, kind, end in all_spans(text, shared.value)[1]:
                if start >= open_end:
                    parts += [text[free:start], f"<{KINDS[kind]}>"]
                open_end = free = max(open_end, end)
            return "".join([*parts, text[free:]])

        return texts.map(clean, na_action=None)

    return documents.withColumn("text", replace("text"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts, digest and positions of personal data, one row per document.

    Counts and ``base_sha256`` cover the patterns' spans, ``spans`` all of them. A NULL text
    counts as empty. Repeated rows repeat, other columns are left out, and an empty table
    gives an empty result.
    """
    found = documents.select("doc_id", annotate(F.col("text"), fit(documents)).alias("found"))
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
