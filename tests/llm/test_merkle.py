"""Test the manifest against a reference Merkle tree, using synthetic and tampered rows."""

import hashlib
import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm.merkle import (
    TreeConfig,
    read_manifest,
    find_unlisted_rows,
    verify_rows,
    write_manifest,
)
from tenorlake.llm.midstate import ParentNode, Subtree
from tenorlake.llm.rows import read_corpus_table
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, read_parquet_rows, table

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    nodes: list[str], arity: int = 3
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(itertools.batched(nodes, arity))
        for proof, position in zip(proofs, positions):
            group, child_index = groups[position // arity], position % arity
            proof.append(
                ("".join(group[:child_index]), "".join(group[child_index + 1 :]))
            )
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row."""

    def sort_key(row):
        doc_id, source, *_ = row
        id_key = (doc_id is not None, doc_id or 0, leaf_of(row))
        return source is not None, (source or "").encode(), *id_key

    source_groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), lambda r: r[1])
    ]
    subtrees = [
        build_reference_tree(list(map(leaf_of, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha256_hex(left, digest, right)
    return digest


def normalize_manifest_rows(rows: list) -> list[tuple]:
    return sorted(((*row[:4], list(map(tuple, row.proof))) for row in rows), key=repr)


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(1, 90), st.integers(2, 5), st.data())
def test_fold_from_midstates_matches_full_rebuild(num_leaves, arity, data):
    nodes = [sha256_hex(str(n)) for n in range(num_leaves)]
    position = data.draw(st.integers(0, num_leaves - 1))
    tree = Subtree([node.encode() for node in nodes], arity)
    assert tree.top.decode() == build_reference_tree(nodes, arity)[0]
    nodes[position] = sha256_hex("other")
    for _ in range(2):
        assert (
            tree.fold(position, nodes[position].encode()).decode()
            == build_reference_tree(nodes, arity)[0]
        )


def test_fold_does_not_rehash_left_siblings():
    first, second, third, replacement = (sha256_hex(name) for name in "abcd")
    parent = ParentNode([first.encode(), second.encode(), third.encode()])
    parent.joined = b"?" * 128 + third.encode()
    assert parent.fold(1, replacement.encode()).decode() == sha256_hex(
        first, replacement, third
    )


@pytest.mark.parametrize(
    "shape", [TreeConfig(tile_levels=1), TreeConfig(arity=2, tile_levels=9)]
)
def test_proofs_match_reference_tree_regardless_of_tiling(spark, tmp_path, shape):
    rng = random.Random(20)
    # The last two source names sort in opposite orders in UTF-8 and UTF-16.
    row_counts = {
        "hot": 28,
        None: 4,
        "": 1,
        "-": 2,
        "B": 3,
        "a": 9,
        "b": 10,
        "é": 1,
        "～": 1,
        "🙂": 2,
    }
    sources = [source for source, count in row_counts.items() for _ in range(count)]
    texts = itertools.cycle([*EDGE_CASE_TEXTS, generate_text(rng, 50_000)])
    rows = [
        (
            doc_id,
            source,
            rng.choice([None, "", "en"]),
            rng.choice([None, -1, 7]),
            next(texts),
        )
        for doc_id, source in zip(rng.sample(range(-99, 99), len(sources)), sources)
    ]
    rows += [
        *[rows[0]] * 3,
        (*rows[0][:4], "same id"),
        *[(None, "hot", None, None, None)] * 2,
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows).repartition(3)
    manifest = write_manifest(docs_df, str(tmp_path / "manifest"), shape)
    actual = verify_rows(manifest, docs_df).collect()
    expected = build_reference_manifest(rows, shape.arity)
    assert normalize_manifest_rows(actual) == sorted(expected, key=repr)
    assert {(row.folded_root, row.verified) for row in actual} == {
        (manifest.root, True)
    }


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(n, f"s{n % 2}", "en", 3, f"a\n{n}") for n in range(8)]
    write_manifest(table(spark, DOCS_SCHEMA, rows), str(tmp_path))
    modified_rows = [
        (0, "s0", "en", 3, "a0"),
        (1, "s0", "en", 3, "a\n1"),
        (2, "s0", "en", 3, None),
    ]
    docs_df = table(
        spark, DOCS_SCHEMA, [*modified_rows, *rows[4:], (9, "s1", "en", 0, "")]
    )
    manifest = read_manifest(spark, str(tmp_path))
    actual = sorted(verify_rows(manifest, docs_df).collect())
    assert [row.verified for row in actual] == [False] * 4 + [True] * 4
    for row, modified_row in zip(actual, modified_rows):
        assert row.folded_root == compute_root_from_proof(
            leaf_of(modified_row), row.proof
        )
    assert actual[3].folded_root is None
    assert sorted(
        row.doc_id for row in find_unlisted_rows(manifest, docs_df).collect()
    ) == [0, 1, 2, 9]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_none_for_empty_table_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    docs_df = table(spark, DOCS_SCHEMA, rows)
    manifest = write_manifest(docs_df, str(tmp_path))
    root = leaf_of(rows[0]) if rows else None
    assert manifest.root == root
    assert verify_rows(manifest, docs_df).collect() == [
        (1, *[root] * 3, [], root, True)
    ] * len(rows)


def test_sample_documents_manifest_matches_reference_tree(spark, medium_dir, tmp_path):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    rows = [
        tuple(map(doc.get, TreeConfig.fields))
        for doc in read_parquet_rows(medium_dir, "documents")
    ]
    actual = verify_rows(write_manifest(docs_df, str(tmp_path)), docs_df).collect()
    assert normalize_manifest_rows(actual) == sorted(
        build_reference_manifest(rows), key=repr
    )
