"""Test the Merkle manifest against reference trees built level by level in memory."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from kitroom.llm.jobs import manifest_audit, manifest_report
from kitroom.llm.merkle_manifest import (
    FIELDS,
    read_manifest,
    find_unlisted_documents,
    verify_copy,
    write_manifest,
)
from tests.llm.corpora import MANY_TASKS_CONF, index_by_id, sample_table
from tests.support import (
    SEED,
    assert_same_rows,
    make_df,
    rows_of,
    sample_dir,
    settings,
    values,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc):
    texts = (None if doc[field] is None else str(doc[field]) for field in FIELDS)
    return digest(
        "-" if text is None else f"{len(text.encode())}:{text}" for text in texts
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes per level)."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, position in enumerate(positions):
            positions[leaf_index], offset = divmod(position, fan_out)
            group = groups[positions[leaf_index]]
            proofs[leaf_index].append(
                {"left": group[:offset], "right": group[offset + 1 :]}
            )
        nodes = list(map(digest, groups))
    return nodes[0], proofs


def reference_proofs(docs, fan_out=16):
    by_source = defaultdict(list)
    for doc in sorted(
        docs, key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, leaf_of(d))
    ):
        by_source[doc["source"]].append(doc)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, by_source[source])), fan_out)
        for source in sources
    ]
    root, source_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for source, (subroot, leaf_proofs), source_proof in zip(
        sources, subtrees, source_proofs
    ):
        for doc, leaf_proof in zip(by_source[source], leaf_proofs):
            entry = {"doc_id": doc["doc_id"], "source": source, "leaf": leaf_of(doc)}
            yield entry | {
                "subroot": subroot,
                "root": root,
                "proof": leaf_proof + source_proof,
            }


def reference_audit(docs, copied_docs):
    copied_leaves = {doc["doc_id"]: leaf_of(doc) for doc in copied_docs}
    for entry in reference_proofs(docs):
        computed_hash, proof = copied_leaves[entry["doc_id"]], entry.pop("proof")
        for step in proof:
            computed_hash = digest([*step["left"], computed_hash, *step["right"]])
        del entry["source"]
        yield entry | {
            "proof_sha256": digest(
                node for step in proof for node in step["left"] + step["right"]
            ),
            "folded_root": computed_hash,
            "verified": computed_hash == entry["root"],
        }


def assert_same_proofs(manifest, docs, fan_out=16):
    expected = reference_proofs(rows_of(docs.select(*FIELDS)), fan_out)
    assert sorted(map(repr, rows_of(manifest.proofs()))) == sorted(map(repr, expected))


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(SEED).shuffle(sources)
    return make_df(
        spark, SCHEMA, [(n, s, "en", 6, f"Text {n}") for n, s in enumerate(sources)]
    )


def test_sample_corpus_verifies_against_its_manifest(spark, output):
    docs = sample_table("documents")
    data_dir = sample_dir("sf0.01")
    assert manifest_report(spark, data_dir, output).count() == len(docs)
    assert_same_rows(
        manifest_audit(spark, data_dir, output), reference_audit(docs, docs)
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {None: 16},
        {"a": 1, "b": 17, "c": 256, "d": 257},
        dict.fromkeys(
            [None, "", "Z", "a", "é", "\uffff", "😀", *map(str, range(10))], 1
        ),
    ],
)
def test_proofs_match_reference_for_single_leaves_and_partial_groups(
    spark, output, sizes
):
    docs = make_corpus(spark, sizes)
    assert_same_proofs(write_manifest(docs, output), docs)


def test_deep_tree_with_skewed_sources_matches_reference_across_many_tasks(
    spark, output
):
    docs = make_corpus(
        spark, {"large": 3000} | {f"small {size}": size for size in range(1, 12)}
    )
    with settings(spark, MANY_TASKS_CONF):
        assert_same_proofs(write_manifest(docs, output, fan_out=2), docs, fan_out=2)


def test_edge_case_rows_are_all_included_and_verified(spark, output):
    rows = [
        *[(None, None, None, None, None)] * 2,
        (None, "web", "en", 0, ""),
        *[(4, "web", "-", -1, "twice")] * 2,
        (4, "web", None, -1, "twice"),
        (-(2**63), "web", "", 3, "\0😀:"),
        (2**63 - 1, "web", "en", 1, "long " * 500_000),
    ]
    conflicting_columns = (
        "leaf root subroot proof parent slot place width tree node key verified".split()
    )
    docs = make_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"map(1, 2) AS {n}" for n in conflicting_columns)
    )
    manifest = write_manifest(docs, output, fan_out=3)
    assert_same_proofs(manifest, docs, fan_out=3)
    assert values(verify_copy(manifest, docs), "verified") == [True] * len(rows)
    assert find_unlisted_documents(manifest, docs).isEmpty()


def test_distinguishes_changed_missing_and_added_documents(spark, output):
    docs = make_corpus(spark, {"a": 30, "b": 10})
    write_manifest(docs.limit(3), output)
    write_manifest(docs, output)
    modified_df = docs.selectExpr(
        *("if(doc_id = 1, 99, doc_id) AS doc_id", "if(doc_id = 2, NULL, lang) AS lang"),
        *("if(doc_id = 3, lower(text), text) AS text", "source", "n_chars"),
    )
    manifest = read_manifest(spark, output)
    failed = index_by_id(verify_copy(manifest, modified_df).filter("NOT verified"))
    assert {doc_id: row["folded_root"] is None for doc_id, row in failed.items()} == {
        1: True,
        2: False,
        3: False,
    }
    assert values(find_unlisted_documents(manifest, modified_df), "doc_id") == [
        2,
        3,
        99,
    ]


def test_empty_corpus_produces_empty_manifest(spark, output):
    docs = make_corpus(spark, {})
    verified_df = verify_copy(write_manifest(docs, output), docs)
    assert verified_df.isEmpty() and verified_df.columns[-3:] == [
        "proof",
        "folded_root",
        "verified",
    ]
