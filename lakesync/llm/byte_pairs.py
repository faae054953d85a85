"""Byte-pair encoding of texts to token ids, and back, with the merge rules of a tokenizer file.

A segment tree holds the rank of the merge that every pair of neighbouring symbols allows. Its
root is the leftmost pair of lowest rank; merging that pair changes three leaves, each in
logarithmic time, so that even a word of a million letters takes seconds. Short words are merged
together: their trees are rows of one array, and each step merges one pair in every word.
"""

from __future__ import annotations

import json
import re
from collections import ChainMap
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.byte_tokens import PATTERN
from lakesync.llm.segments import SegmentEncoder, tokenizer_path
from lakesync.sources.folder import read_table

NO_MERGE = 1 << 62
# Words of up to so many bytes are merged together, in groups of about so many bytes.
SHORT_BYTES = 32
GROUP_BYTES = 1 << 20
# Segments, and words, that a worker remembers (about 25 MB each).
REMEMBERED = 150_000
# Characters from here on may be letters for one Unicode version and unknown to another.
FIRST_UNSURE = "\u0250"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters for themselves, the other bytes for the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return [chr(byte if byte in visible else 0x100 + hidden.index(byte)) for byte in range(256)]


class Merges:
    """Merge rules: which pairs of ids join, in which order of preference, and to what."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs`` are (left, right, joined), most preferred first."""
        self._ranks = {left << 32 | right: rank for rank, (left, right, _) in enumerate(pairs)}
        self._joined = [joined for _, _, joined in pairs]
        keys = np.array([*self._ranks, NO_MERGE], "int64")
        self._order = np.argsort(keys)
        self._keys, self._joined_ids = keys[self._order], np.array([*self._joined, 0], "int64")

    def _found(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Leaves (rank * leaves + place) of pairs of ids; a negative id is no neighbour."""
        pairs = left << 32 | right
        at = np.searchsorted(self._keys, pairs)
        return np.where((self._keys[at] == pairs) & (right >= 0), self._order[at] * leaves + place, NO_MERGE)

    def apply_to_all(self, symbols: np.ndarray) -> None:
        """Merge every row of a matrix whose width is a power of two; -1 fills it up.

        Merged symbols stay at the place of their first one; -1 takes the others' places.
        """
        n, leaves = symbols.shape
        width = leaves + 1
        ids = np.full((n, width), -1, "int64")  # with a last column that no word reaches
        ids[:, :leaves] = symbols
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), NO_MERGE, "int64")
        tree[:, leaves:] = self._found(ids[:, :-1], ids[:, 1:], np.arange(leaves), leaves)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        ids, after, before, tree = (x.reshape(-1) for x in (ids, after, before, tree))
        rows = np.arange(n)
        while True:
            root = tree[rows * 2 * leaves + 1]
            rows, root = rows[root != NO_MERGE], root[root != NO_MERGE]
            if not len(rows):
                break
            rank, place = np.divmod(root, leaves)
            word, top = rows * width, rows * 2 * leaves
            gone = after[word + place]
            following = after[word + gone]
            ids[word + place] = joined = self._joined_ids[rank]
            ids[word + gone] = -1
            after[word + place] = following
            before[word + np.minimum(following, leaves)] = place
            former = before[word + place]
            first = np.maximum(former, 0)
            tree[top + leaves + gone] = NO_MERGE
            tree[top + leaves + place] = self._found(joined, ids[word + np.minimum(following, leaves)], place, leaves)
            changed = self._found(ids[word + first], joined, first, leaves)
            tree[top + leaves + first] = np.where(former >= 0, changed, tree[top + leaves + first])
            nodes = np.concatenate([gone, place, first]) + leaves
            top = np.concatenate([top, top, top])
            for _ in range(leaves.bit_length() - 1):
                nodes >>= 1
                tree[top + nodes] = np.minimum(tree[top + 2 * nodes], tree[top + 2 * nodes + 1])
        symbols[:] = ids.reshape(n, width)[:, :leaves]

    def apply(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, the leftmost pair of lowest rank first."""
        n = len(symbols)
        if n < 2:
            return symbols
        ranks, joined, symbols = self._ranks, self._joined, list(symbols)
        leaves = 1 << (n - 2).bit_length()
        # A leaf is rank * leaves + place, so the smallest is the leftmost of lowest rank.
        tree = [NO_MERGE] * (2 * leaves)
        for place in range(n - 1):
            rank = ranks.get(symbols[place] << 32 | symbols[place + 1])
            if rank is not None:
                tree[leaves + place] = rank * leaves + place
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def update(place: int) -> None:
            """Set the leaf of the pair that starts at a place, and the minima above it."""
            right = after[place]
            rank = ranks.get(symbols[place] << 32 | symbols[right]) if right < n else None
            node, value = leaves + place, NO_MERGE if rank is None else rank * leaves + place
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1]) if node else value

        while tree[1] != NO_MERGE:
            rank, place = divmod(tree[1], leaves)
            gone = after[place]
            symbols[place] = joined[rank]
            after[place] = after[gone]
            before[after[gone]] = place
            after[gone] = n
            if gone < n - 1:
                update(gone)
            update(place)
            if before[place] >= 0:
                update(before[place])
        out, place = [], 0
        while place < n:
            out.append(symbols[place])
            place = after[place]
        return out


class BytePairEncoder(SegmentEncoder):
    """Maps texts to lists of bytes: the ids of their segments as little-endian 32-bit numbers.

    Strings of special tokens in a text become those tokens, or plain text if not ``special``.
    """

    def __init__(self, path: str, special: bool = True):
        super().__init__(path, len, REMEMBERED)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        rules = [rule if isinstance(rule, list) else rule.split(" ") for rule in model["merges"]]
        self._merges = Merges([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules])
        self._byte_ids = np.array([vocabulary[letter] for letter in byte_letters()], "int64")
        special_ids = {token.content: np.array([number], "<u4").tobytes() for number, token in
                       self._tokenizer.get_added_tokens_decoder().items()} if special else {}
        self._special = re.compile("(" + "|".join(map(re.escape, special_ids)) + ")") if special_ids else None
        self._split = regex.compile(PATTERN).findall
        self._words: dict[str, bytes] = special_ids

    def words(self, text: str) -> list[str]:
        """What the tokenizer merges apart from each other: words, numbers, signs and blanks."""
        if self._special and self._special.search(text):
            parts = self._special.split(text)  # every second one is a special token
            return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self.words(part))]
        if text.isascii() or max(text) < FIRST_UNSURE:
            return self._split(text)
        return [text[start:stop] for _, (start, stop) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _merged(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word."""
        out, by_size = {}, {}
        for word in words:
            data = word.encode()
            if len(data) > SHORT_BYTES:
                ids = self._merges.apply(self._byte_ids[np.frombuffer(data, np.uint8)].tolist())
                out[word] = np.array(ids, "<u4").tobytes()
            else:
                by_size.setdefault(1 << (len(data) - 1).bit_length(), []).append((word, data))
        for size, group in by_size.items():
            for start in range(0, len(group), GROUP_BYTES // size):
                part = group[start:start + GROUP_BYTES // size]
                lengths = np.array([len(data) for _, data in part])
                symbols = np.full((len(part), size), -1, "int64")
                symbols[np.arange(size) < lengths[:, None]] = self._byte_ids[
                    np.frombuffer(b"".join(data for _, data in part), np.uint8)]
                if size > 1:
                    self._merges.apply_to_all(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                stops = (4 * np.cumsum(kept.sum(1))).tolist()
                for (word, _), first, stop in zip(part, [0, *stops], stops):
                    out[word] = ids[first:stop]
        return out

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts, each different word being merged once."""
        split, known = list(map(self.words, texts)), self._words
        new = self._merged(set().union(*split).difference(known))
        if len(known) < REMEMBERED:
            known.update(new)
        else:
            known = ChainMap(known, new)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    _encode = encode_all


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """Encoder of a tokenizer file; kept by each Python worker."""
    return BytePairEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    tokens = {number: bytes(byte_of[letter] for letter in token) for token, number in tokenizer["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]}
    return [tokens.get(number, b"") for number in range(max(tokens) + 1)]


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of each text as bytes, four a token (little-endian); NULL counts as empty.

    ``tokenizer`` is a byte-level ``.json`` file that every executor can read. The ids equal those
    of the tokenizers library without added special tokens, truncation and padding.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(found) for found in encoder(tokenizer)(texts)], dtype=object)

    # Spark would run a deterministic function again for each use of its column.
    return ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def decoded(ids: Iterable[bytes | None], tokenizer: str) -> list[str | None]:
    """The text of each list of ids; bytes that are no UTF-8 become U+FFFD, None stays."""
    tokens = token_bytes(tokenizer)
    return [None if data is None else
            b"".join(map(tokens.__getitem__, np.frombuffer(data, "<u4").tolist())).decode("utf-8", "replace")
            for data in ids]


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of each row of ``encode``; bytes that are no UTF-8 become U+FFFD, NULL stays."""
    @F.pandas_udf("string")
    def texts(batch: pd.Series) -> pd.Series:
        return pd.Series(decoded(batch, tokenizer), dtype=object)

    return texts(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """A struct of each text's ``ids``, as ``encode`` gives them, and of the text ``decoded`` from them.

    One Python worker does both, which takes half the memory of ``decode(encode(...))``.
    """
    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = [b"".join(found) for found in encoder(tokenizer)(texts)]
        return pd.DataFrame({"ids": ids, "decoded": decoded(ids, tokenizer)}, dtype=object)

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row; repeated rows repeat, other columns are left out."""
    return documents.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    trips = read_table(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", round_trip(F.col("text"), tokenizer).alias("trip"))
    return trips.select("doc_id", (F.octet_length("trip.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("trip.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"))
