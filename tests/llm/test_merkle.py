"""Merkle manifests against trees that are built whole."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import merkle
from ridgeline.llm.tables import scan
from tests.conftest import data_dir


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some leaves, and each leaf's siblings from the bottom up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    proofs[owner] += [nodes[j] for j in run if j != i]
        owners = [[o for i in run for o in owners[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_whole_trees(spark, folder):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    rows = scan(spark, data_dir(folder), "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()
    langs = sorted({r.lang for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r.lang == lang), key=lambda r: r.doc_id) for lang in langs]
    trees = [tree([h(*map(field, r)) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    expected = {}
    for group, (subroot, siblings), over in zip(groups, trees, above):
        for row, own in zip(group, siblings):
            expected[row.doc_id] = (h(*map(field, row)), subroot, root, h(*own, *over))
    found = merkle.document_proofs(spark, data_dir(folder)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    texts = {r.doc_id: r.text or "" for r in rows}
    for r in found:
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id])
        assert r.verified == (not changed) == (r.folded_root == root)


def test_trees_of_several_stored_levels(spark, scratch_dir):
    rows = spark.range(700).select("id", (F.col("id") % 7 == 0).cast("int").alias("tree"), F.col("id").alias("proof"))
    rows = rows.withColumn("leaf", merkle.leaf("id"))
    merkle.write_manifest(rows, "tree", "id", "leaf", f"{scratch_dir}/m", levels=1)
    found = merkle.proofs(spark, f"{scratch_dir}/m")
    assert found.columns == ["id", "tree", "leaf", "subroot", "root", "proof"]
    leaves = [[h(f"{len(str(i))}:{i}") for i in range(700) if (i % 7 == 0) == sevens] for sevens in (False, True)]
    roots = [tree(one)[0] for one in leaves]
    checked = found.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(checked) == 700
    assert all(r.root == r.again == h(*roots) and r.subroot == roots[r.tree] for r in checked)


def test_repeated_rows_and_empty_tables(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "")], "id int, lang string").withColumn("leaf", merkle.leaf("id", "lang"))
    merkle.write_manifest(rows, "lang", "id", "leaf", f"{scratch_dir}/few")
    twice, null = h("1:1", "-"), h("-", "0:")
    found = {(r.leaf, r.subroot, r.root) for r in merkle.proofs(spark, f"{scratch_dir}/few").collect()}
    pair = h(twice, twice)
    assert found == {(twice, pair, h(pair, null)), (null, null, h(pair, null))}
    merkle.write_manifest(rows.limit(0), "lang", "id", "leaf", f"{scratch_dir}/none")
    assert merkle.proofs(spark, f"{scratch_dir}/none").collect() == []
