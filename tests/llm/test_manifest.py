"""Test manifests against in-memory reference Merkle trees."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_row_counts
from txnmill.llm.manifest import Manifest
from txnmill.llm.merkle import fold, concat_sibling_digests


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Return the root digest and the concatenated sibling digests for each leaf."""
    proofs, span = [""] * len(nodes), 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf in range(len(proofs)):
            group_index, position = divmod(leaf // span, fanout)
            proofs[leaf] += "".join(
                sibling_groups[group_index][:position]
                + sibling_groups[group_index][position + 1 :]
            )
        nodes, span = [sha256(*siblings) for siblings in sibling_groups], span * fanout
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fanout: int = 8) -> Counter:
    """Return the expected (doc_id, leaf, subroot, root, siblings) tuple for each row."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, lang))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_digest(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        reference_merkle_tree([reference_leaf_digest(row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return Counter(
        (row[0], reference_leaf_digest(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    )


def collect_proofs(proofs) -> Counter:
    flattened = proofs.withColumn("siblings", concat_sibling_digests(F.col("proof")))
    return collect_row_counts(
        flattened, "doc_id", "leaf", "subroot", "root", "siblings"
    )


def make_grouped_rows(sizes: list[int]) -> list[tuple]:
    group_keys = [None, "", "é", "Z", "en", "😀", "￿", *"abcdefghij"]
    langs = [
        lang for lang, size in zip(group_keys, sizes, strict=False) for _ in range(size)
    ]
    doc_ids = random.Random(0).sample(range(-50, 5000), len(langs))
    return [
        (doc_id, f"Text {doc_id}", lang, "web", 9)
        for doc_id, lang in zip(doc_ids, langs, strict=True)
    ]


@pytest.mark.parametrize(
    ("fanout", "stride", "sizes"),
    [
        (8, 3, [1, 8, 9, 64, 65, 512, 513, 1100, 2]),
        (2, 2, [1, 2, 3, 4, 5, 16, 17, 65]),
        (3, 1, [10, 1, 1, 1]),
        (8, 3, [1]),
    ],
)
def test_proofs_match_reference_trees(spark, tmp_path, fanout, stride, sizes):
    rows = make_grouped_rows(sizes)
    Manifest.write(
        make_documents_df(spark, rows), str(tmp_path), fanout=fanout, stride=stride
    )
    manifest = Manifest.read(spark, str(tmp_path))
    proofs = manifest.proofs().filter(
        fold(F.col("leaf"), F.col("proof")) == manifest.root
    )
    assert collect_proofs(proofs) == reference_proofs(rows, fanout)
    assert (manifest.n_rows, manifest.n_groups) == (len(rows), len(sizes))


def test_manifest_stores_levels_at_stride_and_detects_tampering(spark, tmp_path):
    rows = make_grouped_rows([70, 3])
    manifest = Manifest.write(
        make_documents_df(spark, rows), str(tmp_path), fanout=2, stride=3
    )
    assert sorted(path.name for path in (tmp_path / "rows").iterdir()) == [
        "level-0",
        "level-3",
        "level-6",
    ]
    subset_proofs = manifest.proofs(make_documents_df(spark, rows[:2]))
    assert (
        len(collect_proofs(subset_proofs) & reference_proofs(rows, 2))
        == subset_proofs.count()
        == 2
    )

    # Tamper with three rows: change a text, change a language and use an ID not in the manifest.
    (id_a, _, *rest_a), (id_b, text, _, *rest_b) = rows[:2]
    tampered_rows = [
        (id_a, "other", *rest_a),
        (id_b, text, "en", *rest_b),
        (9999, *rows[2][1:]),
    ]
    tampered_docs = make_documents_df(spark, tampered_rows + rows[3:])
    actual = {row.doc_id: row for row in manifest.verify(tampered_docs).collect()}
    assert {doc_id for doc_id, row in actual.items() if not row.verified} == {
        id_a,
        id_b,
        9999,
    }
    assert len(actual) == len(rows) and actual[id_a].leaf == reference_leaf_digest(
        rows[0]
    )
    assert (
        actual[id_a].folded_root not in (None, manifest.root)
        and actual[9999].proof is None
    )
    assert collect_row_counts(manifest.missing(tampered_docs), "*") == Counter(
        (r[0], reference_leaf_digest(r)) for r in rows[:3]
    )


def test_manifest_includes_and_verifies_all_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, [None, "en"][len(text or "") % 2], None, doc_id)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"proof": F.lit(1), "id": F.lit(1), "digest": F.lit(1)}
    )
    manifest = Manifest.write(docs, str(tmp_path))
    assert collect_proofs(manifest.proofs()) == reference_proofs(rows)
    expected = Counter((row[0], reference_leaf_digest(row), True) for row in rows)
    assert (
        collect_row_counts(manifest.verify(docs), "doc_id", "leaf", "verified")
        == expected
    )


def test_empty_manifest_has_no_root_and_rejects_all_rows(spark, tmp_path):
    manifest = Manifest.write(make_documents_df(spark, []), str(tmp_path))
    assert (manifest.root, manifest.n_rows, manifest.proofs().collect()) == (
        None,
        0,
        [],
    )
    assert collect_row_counts(
        manifest.verify(make_documents_df(spark, [(1, "a")])), "verified"
    ) == Counter([(False,)])
