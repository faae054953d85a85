"""Token counts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.segments import count_encoder, tokenizer_path
from lakesync.sources.folder import read_table

CONTEXT_TOKENS = 2048


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text, NULL counting as empty.

    ``tokenizer`` is a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file that every
    executor can read. Only the numbers leave the Python workers. Batches are regrouped by
    size, and long texts are cut where no token can cross.
    """
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            pieces = SentencePieceProcessor(model_file=tokenizer)
            for texts in batches:
                yield pd.Series([len(pieces.encode(t)) for t in texts], dtype="int64")
        else:
            encoder = count_encoder(tokenizer)
            for texts in batches:
                yield pd.Series([sum(found) for found in encoder(texts)], dtype="int64")

    return F.pandas_udf(lengths, "long")(F.coalesce(text, F.lit("")))


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens per document and whether it exceeds ``limit`` tokens.

    One row per input row; repeated rows repeat, and other columns are left out.
    """
    return (documents
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the lower-case word BPE vocabulary."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return count_tokens(documents, tokenizer_path("word_bpe_49k.json"))
