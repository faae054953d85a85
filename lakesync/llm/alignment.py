"""Alignment of the tokens that two tokenizers make of the same texts.

Where a byte-level token and a piece end at the same byte, they are linked. How often a pair of
ids is linked in the whole corpus tells which partners belong together. Documents hold far more
links than there are different pairs, so the links stay where they were made:

1. Each task collects links of many documents in a run, sorted by piece id, then token id. The run
   is cut into partitions by piece id and stored compressed: its pairs with their totals apart
   from the documents that hold them.
2. One task a partition merges the pairs of all runs with a heap. All pairs of a piece come in
   a row, so that its largest count is known before the next piece; the counts go back to the
   runs they came from.
3. Each run adds up its documents' links with these counts.

A frequent pair is one entry of each run, however many documents hold it.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections import ChainMap
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesync.llm.byte_pairs import BytePairEncoder, token_bytes
from lakesync.llm.segments import BLOCK_CHARS, REMEMBERED, tokenizer_path
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

# Links that a task sorts together (about 100 MB while it does).
RUN_LINKS = 1 << 21
# Partitions of the pairs, by the last bits of the piece id.
PARTITIONS = 256
ID_BITS = 24
# Documents handed on together, by the size of their groups' text.
OUTPUT_CHARS = 1 << 23

# What a task stores: a run's number, then the fields of a document or those of a partition.
DOCUMENT_FIELDS = 7
STORED = pa.schema([("run", pa.int64()), ("number", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                    ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                    ("part", pa.int32()), ("pairs", pa.binary()), ("holders", pa.binary())])


class Aligner:
    """Aligns texts word by word: at a space after a visible character both tokenizers start anew."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor

        self._bytes = BytePairEncoder(byte_tokenizer, special=False)
        self._sizes = np.array([len(token) for token in token_bytes(byte_tokenizer)])
        self._pieces = SentencePieceProcessor(model_file=piece_model)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._piece_bytes = [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name)
                             else name.replace("▁", " ").encode() for name in names]
        self._piece_sizes = np.array(list(map(len, self._piece_bytes)))
        ids = np.arange(len(names))
        self._piece_keys = (ids % PARTITIONS << ID_BITS | ids) << ID_BITS
        # Each id as text, followed by a comma, or by what ends its side of a group.
        self._names = np.array([[f"{i}{end}" for i in range(max(len(names), len(self._sizes)))] for end in ",|;"], object)
        # A vocabulary with pieces over several words needs whole texts.
        self._cut = None if any(re.search("[^▁]▁", name) for name in names) else re.compile(r"(?<=\S)(?= )")
        self._spaces = re.compile(r"\s ")
        self._known: dict[str, tuple | None] = {}
        self._last_space = self._pieces.encode("a ")[len(self._pieces.encode("a")):]

    def _parts(self, text: str) -> list[str]:
        """Parts of ' ' and the text that both tokenizers treat apart; each starts with a space."""
        if self._cut is None:
            return [" " + text]
        if text[0] == " " or self._spaces.search(text):
            return self._cut.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def _aligned(self, parts: list[str], tokens: list[bytes], pieces: list[list[int]]
                 ) -> Iterator[tuple[int, int, str, bytes] | None]:
        """For each part the numbers of its tokens and pieces, its groups as text, each with a
        semicolon, and its pairs; None if the pieces don't have its bytes."""
        def changed(text: str, ids: Iterable[int]) -> bool:
            return b"".join(map(self._piece_bytes.__getitem__, ids)) != text.encode()

        if changed("".join(parts), chain.from_iterable(pieces)):
            good = [not changed(part, ids) for part, ids in zip(parts, pieces)]
            found = self._aligned(*(list(compress(x, good)) for x in (parts, tokens, pieces)))
            yield from (next(found) if fits else None for fits in good)
            return
        a, b = np.frombuffer(b"".join(tokens), "<u4"), np.fromiter(chain.from_iterable(pieces), "int64")
        ends_a, ends_b = np.cumsum(self._sizes[a]), np.cumsum(self._piece_sizes[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        pairs = (self._piece_keys[b[last_b]] | a[last_a]).astype("uint64").tobytes()
        # Texts of all ids with what follows them, ordered by group, tokens before pieces.
        names = np.concatenate([self._names[0, a], self._names[0, b]])
        names[last_a], names[len(a) + last_b] = self._names[1, a[last_a]], self._names[2, b[last_b]]
        group = np.concatenate([2 * np.searchsorted(ends, ends_a), 2 * np.searchsorted(ends, ends_b) + 1])
        names = names[np.argsort(group, kind="stable")].tolist()
        n_a, n_b = [len(ids) // 4 for ids in tokens], [len(ids) for ids in pieces]
        n_groups = np.searchsorted(ends, ends_a[np.cumsum(n_a) - 1], "right").tolist()
        name = pair = 0
        for in_a, in_b, groups in zip(n_a, n_b, n_groups):
            yield in_a, in_b, "".join(names[name:name + in_a + in_b]), pairs[pair:8 * groups]
            name, pair = name + in_a + in_b, 8 * groups

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Numbers of tokens and pieces, groups and pairs of each text; none if it is empty or was changed."""
        split, known = [self._parts(text) if text else [] for text in texts], self._known
        parts = list(set().union(*split).difference(known))
        # The model adds the first space by itself, but not to an empty text.
        pieces = self._pieces.encode([part[1:] for part in parts], num_threads=1)
        pieces = [ids if part != " " else self._last_space for part, ids in zip(parts, pieces)]
        new = dict(zip(parts, self._aligned(parts, self._bytes.encode_all(parts), pieces))) if parts else {}
        if len(known) < REMEMBERED:
            known.update(new)
        else:
            known = ChainMap(known, new)
        for parts in split:
            found = list(map(known.__getitem__, parts))
            a, b, groups, pairs = zip(*found) if found and None not in found else ((), (), (), ())
            yield sum(a), sum(b), "".join(groups)[:-1], np.frombuffer(b"".join(pairs), np.uint64)


def in_groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Neighbouring texts in groups of about ``BLOCK_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield group
            group, size = [], 0
    yield group


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """Aligner of two tokenizer files; kept by each Python worker."""
    return Aligner(byte_tokenizer, piece_model)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of unsigned numbers, compressed."""
    return zstandard.compress(b"".join(c.astype("<u8", copy=False).tobytes() for c in columns), 3)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u8").reshape(columns, -1)


def run_partitions(links: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """Partition number, pairs (key, links) and holders (pair's place, document, links) of a run.

    ``links`` has the pairs of each document, whose number is its place in the list.
    """
    keys, place = np.unique(np.concatenate(links), return_inverse=True)
    document = np.repeat(np.arange(len(links)), [len(pairs) for pairs in links])
    held, times = np.unique(place * len(links) + document, return_counts=True)
    place, document = np.divmod(held, len(links))
    first = np.searchsorted(place, np.arange(len(keys)))
    totals = np.add.reduceat(times, first) if len(keys) else times
    parts = keys >> np.uint64(2 * ID_BITS)
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)]
    for start, stop in zip(edges[:-1], edges[1:]):
        if start < stop:
            rows = slice(first[start], first[stop] if stop < len(keys) else None)
            yield (int(parts[start]), packed(keys[start:stop], totals[start:stop]),
                   packed(place[rows] - start, document[rows], times[rows]))


def merged_counts(runs: list[bytes]) -> list[array]:
    """For each run's pairs, in their order: twice the pair's count in all runs, plus 1 if no
    other pair of its piece has a higher one."""
    opened = [unpacked(data, 2).tolist() for data in runs]
    out = [array("q") for _ in runs]
    heap = [(keys[0], number, 0) for number, (keys, _) in enumerate(opened)]
    heapq.heapify(heap)
    pairs: list[tuple[int, list[int]]] = []  # of the current piece: count and runs that hold it
    piece = None

    def hand_back() -> None:
        best = max((count for count, _ in pairs), default=0)
        for count, holders in pairs:
            for number in holders:
                out[number].append(2 * count + (count == best))
        pairs.clear()

    while heap:
        key = heap[0][0]
        if key >> ID_BITS != piece:
            hand_back()
            piece = key >> ID_BITS
        count, holders = 0, []
        while heap and heap[0][0] == key:
            _, number, place = heap[0]
            keys, totals = opened[number]
            count += totals[place]
            holders.append(number)
            if place + 1 < len(keys):
                heapq.heapreplace(heap, (keys[place + 1], number, place + 1))
            else:
                heapq.heappop(heap)
        pairs.append((count, holders))
    hand_back()
    return out


def _collect(byte_tokenizer: str, piece_model: str):
    """Rows of ``STORED``: one for every document and one for every partition of a run."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_tokenizer, piece_model)
        run = TaskContext.get().partitionId() << 32
        links: list[np.ndarray] = []
        size = 0

        def stored(rows: list[tuple], first: int) -> pa.RecordBatch:
            """Rows with values for the fields after ``run`` from a certain one on."""
            values = [[run] * len(rows), *[[None] * len(rows)] * first, *map(list, zip(*rows))]
            values += [[None] * len(rows)] * (len(STORED) - len(values))
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, STORED)], schema=STORED)

        for batch in batches:
            rows, chars = [], 0
            aligned = (found for group in in_groups(batch["text"].to_pylist()) for found in align(group))
            for doc_id, (n_a, n_b, groups, pairs) in zip(batch["doc_id"].to_pylist(), aligned):
                rows.append((len(links), doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, len(pairs), groups))
                links.append(pairs)
                size += len(pairs)
                chars += len(groups)
                if chars >= OUTPUT_CHARS or size >= RUN_LINKS:
                    yield stored(rows, 0)
                    rows, chars = [], 0
                if size >= RUN_LINKS:
                    yield stored(list(run_partitions(links)), DOCUMENT_FIELDS)
                    links, size, run = [], 0, run + 1
            if rows:
                yield stored(rows, 0)
        if size:
            yield stored(list(run_partitions(links)), DOCUMENT_FIELDS)

    return collect


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    counts = merged_counts(list(runs["pairs"]))
    return pd.DataFrame({"run": runs["run"], "part": runs["part"], "counts": [packed(np.array(c)) for c in counts]})


def _add_up(held: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """Links with the highest count and the sum of counts of each document of a run."""
    if held.empty:
        return pd.DataFrame({"run": [], "number": [], "n_best": [], "count_sum": []})
    counts = dict(zip(counted["part"], counted["counts"]))
    parts = [(unpacked(holders, 3).astype("int64"), unpacked(counts[part], 1)[0].astype("int64"))
             for part, holders in zip(held["part"], held["holders"])]
    n = 1 + max(int(documents.max()) for (_, documents, _), _ in parts)
    best, total = np.zeros(n, "int64"), np.zeros(n, "int64")
    for (place, document, times), count in parts:
        np.add.at(best, document, times * (count[place] & 1))
        np.add.at(total, document, times * (count[place] >> 1))
    return pd.DataFrame({"run": held["run"].iloc[0], "number": np.arange(n), "n_best": best, "count_sum": total})


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_model: str, *, groups: Column | None = None) -> DataFrame:
    """Each document's tokens (a, of ' ' and its text), pieces (b), the groups they form and its links.

    ``byte_tokenizer`` is a byte-level ``.json`` file and ``piece_model`` a sentencepiece ``.model``
    that adds a space. A group ends where a token and a piece end together; ``groups`` lists them as
    'a1,a2|b1;a3|b2,b3', and an expression over it can be stored instead (a digest, for instance).
    ``n_best`` counts the links whose pair of ids is linked most often among those of its piece id,
    ties included, and ``count_sum`` adds up the links' counts. Texts that are NULL, empty or
    changed by a tokenizer have no tokens. Each row counts, repeated ones too; other columns are
    left out.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "token-links")
    (documents.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_collect(byte_tokenizer, piece_model), from_arrow_schema(STORED))
     .withColumn("groups", F.col("groups") if groups is None else groups).write.parquet(path))
    stored = spark.read.parquet(path)
    runs = stored.where("part IS NOT NULL")
    counts = runs.select("run", "part", "pairs").groupBy("part").applyInPandas(_merge, "run long, part int, counts binary")
    sums = (runs.select("run", "part", "holders").groupBy("run").cogroup(counts.groupBy("run"))
            .applyInPandas(_add_up, "run long, number int, n_best long, count_sum long"))
    return (stored.where("part IS NULL").join(sums, ["run", "number"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Links between byte-level tokens and pieces of all documents, with a digest of their groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_documents(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"), groups=digest).withColumnRenamed("groups", "groups_sha256")
