"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.byte_pairs import encoder
from lakesync.llm.byte_tokens import END_OF_TEXT, byte_encoding
from lakesync.llm.packing_plan import plan_runs
from lakesync.llm.segments import tokenizer_path
from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

SEQUENCE_TOKENS = 2048
# Pieces of one length that are numbered together in one task, on average.
PIECES_PER_BLOCK = 20_000


def cut_pieces(documents: DataFrame, ranks: str, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
               end_id: int = 0) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut if over ``capacity``.

    A NULL text counts as empty and gives one piece with the end id alone. The first piece of
    a longer document takes the odd length, so all others fill a sequence. Repeated rows give
    repeated pieces.

    ``ranks`` and ``tokenizer`` are the same vocabulary as ``.tiktoken`` and ``.json`` files; the
    second serves texts that the first one's library refuses, such as a million blanks.
    """
    @F.pandas_udf("start array<long>, length array<long>, ids_crc32 array<long>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        encoding, end = byte_encoding(ranks), np.array([end_id], "<u4")
        rows = []
        for text in texts:
            try:
                ids = encoding.encode_to_numpy(text or "", allowed_special=set(END_OF_TEXT))
            except ValueError:
                ids = np.frombuffer(b"".join(next(encoder(tokenizer)([text]))), "<u4")
            ids = np.concatenate([ids.astype("<u4", copy=False), end])
            stops = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            starts = np.concatenate([[0], stops[:-1]])
            rows.append((starts, stops - starts, [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)]))
        return pd.DataFrame(rows, columns=["start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long"), cut("text").alias("cut"))
            .select("doc_id", F.posexplode(F.arrays_zip("cut.start", "cut.length", "cut.ids_crc32")).alias("piece", "cut"))
            .select("doc_id", "piece", "cut.start", "cut.length", "cut.ids_crc32"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (with its ``length``) a ``sequence_id`` and a gapless ``offset`` in it.

    ``pieces`` is read more than once and should be a written table. Only the number of pieces
    per length is planned on the driver (see ``packing_plan``). Pieces of a length are then
    numbered in blocks, so that a frequent length is spread over many tasks, and each takes
    the place planned for its number. An empty table stays empty, and columns named like a
    result are replaced.
    """
    taken = {"length", "sequence_id", "offset", "_block", "_rank", "_before", "_place"}
    others = [c for c in pieces.columns if c not in taken]
    pieces = pieces.select(*others, "length")
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan_runs(counts, capacity)
    first, length_at, sequence_at, offset_at = [], [], [], []
    placed: dict[int, int] = dict.fromkeys(counts, 0)
    sequence = 0
    for held, copies in runs:
        offset = 0
        for length in held:
            first.append(placed[length])
            length_at.append(length)
            sequence_at.append(sequence)
            offset_at.append(offset)
            placed[length] += copies
            offset += length
        sequence += copies
    order = np.lexsort((first, length_at))
    first, length_at, sequence_at, offset_at = (
        np.array(x, "int64")[order] for x in (first, length_at, sequence_at, offset_at))
    # Slots of a length lie together, by the number of the first piece they take.
    starts = {length: int(np.searchsorted(length_at, length)) for length in counts}
    stops = {length: int(np.searchsorted(length_at, length, "right")) for length in counts}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), "int64")
        ranks = rank.to_numpy()
        for value, rows in length.groupby(length).indices.items():
            low, high = starts[value], stops[value]
            at[rows] = low + np.searchsorted(first[low:high], ranks[rows], "right") - 1
        return pd.DataFrame({"sequence_id": sequence_at[at] + ranks - first[at],
                             "offset": offset_at[at]})

    blocks = max(1, sum(counts.values()) // PIECES_PER_BLOCK)
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*others), F.lit(blocks)))
    within = Window.partitionBy("length", "_block").orderBy(*others)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = (blocked.groupBy("length", "_block").agg(F.count("*").alias("_n"))
              .select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (blocked.withColumn("_rank", F.row_number().over(within) - 1)
            .join(totals, ["length", "_block"])
            .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
            .select(*others, "length", "_place.sequence_id", "_place.offset"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Cut and pack documents with the byte-level vocabulary; pieces are tokenized once."""
    spark = documents.sparkSession
    path = new_work_dir(spark, "token-pieces")
    cut_pieces(documents, tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("byte_bpe_50k.json")).write.parquet(path)
    return pack(spark.read.parquet(path))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, folder, "documents", "doc_id", "text"))
