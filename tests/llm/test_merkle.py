"""The Merkle manifest against a tree built in memory, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from lakesync.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof int, size int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes):
    """Root of the nodes and, for each of them, the siblings on its way."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            siblings[i] += nodes[run:place] + nodes[place + 1:run + 16]
            at[i] = place // 16
        nodes = [digest(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def brute_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], row_digest(row[:5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, upper = climb([trees[g][0] for g in order])
    return {(doc_id, leaf): (trees[g][0], root, digest(trees[g][1][i] + upper[n]))
            for n, g in enumerate(order) for i, (doc_id, leaf) in enumerate(sorted(groups[g]))}


def made_up(sizes):
    rows = []
    for group, size in sizes.items():
        rows += [(len(rows) + i * 7 % size, group, "en" if i % 3 else None, i, f"Text Ä {i}" if i % 5 else None, 1, 2) for i in range(size)]
    return rows


@pytest.mark.parametrize("sizes", [
    {"web": 300, None: 17, "": 1, "ä": 16, "Z": 33}, {f"s{i:03}": 1 + i % 3 for i in range(40)}, {"one": 50}, {"one": 1},
    {None: 1, "b": 1}], ids=["uneven", "many groups", "one group", "one row", "two rows"])
def test_proofs_equal_a_tree_in_memory(spark, tmp_path, sizes):
    rows = made_up(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    expected = brute_manifest(rows)
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[4] for row in rows}
    for row in found:
        assert (row["subroot"], row["root"], row["proof_sha256"]) == expected[row["doc_id"], row["leaf"]]
        changed = crc32(str(row["doc_id"]).encode()) % 5 == 0 and texts[row["doc_id"]] is not None
        assert row["verified"] == (row["folded_root"] == row["root"]) == (not changed)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(None, "a", 1), (None, "a", 1), (3, None, 2), (3, None, 2), (3, None, 3)] * 5
    leaves = spark.createDataFrame(rows, "doc_id long, source string, root int").withColumn(
        "leaf", merkle.row_digest(*map(merkle.F.col, ("doc_id", "source", "root"))))
    proven = merkle.with_proofs(leaves)
    assert proven.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"]
    found = proven.withColumn("folded", merkle.folded(proven["leaf"], proven["proof"])).collect()
    assert len(found) == len(rows)
    assert len({row["root"] for row in found} | {row["folded"] for row in found}) == 1
    assert merkle.with_proofs(leaves.where("false")).count() == 0
