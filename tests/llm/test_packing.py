import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenorlake.llm.arrays import SLICE_BYTES
from tenorlake.llm.packing import (
    IDS_PER_POOL,
    POOLS_PER_TASK,
    Piece,
    balance_steps,
    pack_documents,
    pack_by_tier,
)
from tenorlake.llm.queries import packed_documents
from tenorlake.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_parquet_rows,
    table,
)

CONTEXT_LENGTHS = [16, 32, 64]


def plan(lengths):
    tiers = [
        next(size for size in CONTEXT_LENGTHS if length <= size) for length in lengths
    ]
    return pack_by_tier(lengths, tiers, CONTEXT_LENGTHS)


def assert_gapless_and_full(pieces):
    underfilled_by_pool = Counter()
    for sequence_id, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        (context_length,) = set(sequence["context"])
        assert list(sequence["offset"]) == list(
            sequence["length"].cumsum() - sequence["length"]
        )
        if sequence["length"].sum() != context_length:
            assert sequence["length"].sum() < context_length == pieces["context"].max()
            underfilled_by_pool[sequence_id // IDS_PER_POOL] += 1
    assert max(underfilled_by_pool.values(), default=0) <= 1


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5_000),
        *(generate_text(rng, rng.randint(1, 25)) for _ in range(400)),
    ]
    return [*enumerate(texts), (None, "no id"), *[(-1, "a repeated row")] * 200]


@pytest.fixture(scope="module")
def pieces(spark, encoder, rows):
    docs_df = table(spark, TEXT_SCHEMA, rows).repartition(3)
    return pack_documents(
        docs_df, encoder, CONTEXT_LENGTHS, ranks=2, pool_bytes=15_000
    ).toPandas()


def test_every_token_is_packed_exactly_once(rows, pieces, byte_tokenizer):
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = [
            *byte_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )
    for piece in pieces.itertuples():
        token_ids = np.frombuffer(piece.ids, "<u4")
        doc_id = None if np.isnan(piece.doc_id) else piece.doc_id
        assert len(token_ids) == piece.length > 0
        actual.update(
            (doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(token_ids, piece.start)
        )
    assert actual == expected


def test_sequences_are_full_and_long_contexts_are_filled_from_shorter_tiers(pieces):
    assert_gapless_and_full(pieces)
    assert set(pieces["context"]) == set(CONTEXT_LENGTHS)
    assert set(pieces.query("context == 64")["tier"]) == set(CONTEXT_LENGTHS)


def test_token_counts_are_balanced_across_ranks_in_each_step(pieces):
    underfilled_steps = Counter()
    for step_id, step in pieces.groupby("step_id"):
        (context_length,) = set(step["context"])
        if list(step.groupby("rank")["sequence_id"].nunique() * context_length) != [
            64,
            64,
        ]:
            underfilled_steps[step_id // IDS_PER_POOL, context_length] += 1
    assert max(underfilled_steps.values()) == 1


def test_long_text_and_duplicate_rows_are_distributed_across_all_pools(pieces):
    pools = pieces.assign(pool=pieces["sequence_id"] // IDS_PER_POOL).groupby("doc_id")[
        "pool"
    ]
    assert (
        pools.nunique()[-1]
        == pools.nunique()[len(EDGE_CASE_TEXTS)]
        == pools.max().max() + 1
        > 3
    )


def test_fills_gaps_with_whole_chunks_before_splitting():
    assert plan([40, 24, 16, 50, 14]) == {
        64: [[Piece(3, 0, 50), Piece(4, 0, 14)], [Piece(0, 0, 40), Piece(1, 0, 24)]],
        32: [],
        16: [[Piece(2, 0, 16)]],
    }


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_packing_leaves_at_most_one_sequence_underfilled(lengths):
    covered_offsets = defaultdict(list)
    underfilled_contexts = []
    for context_length, sequences in plan(lengths).items():
        for sequence in sequences:
            num_tokens = sum(piece.length for piece in sequence)
            assert 0 < num_tokens <= context_length
            underfilled_contexts += [context_length] * (num_tokens < context_length)
            for chunk, offset, length in sequence:
                covered_offsets[chunk] += range(offset, offset + length)
    assert underfilled_contexts in ([], [64])
    assert [sorted(covered_offsets[n]) for n in range(len(lengths))] == [
        list(range(n)) for n in lengths
    ]


def test_steps_group_sequences_with_similar_attention_cost():
    single_piece = [Piece(0, 0, 64)]
    multi_piece = [Piece(0, 0, 8)] * 8
    steps = [
        (step, rank, sequence)
        for _, step, rank, sequence in balance_steps(
            {64: [single_piece, multi_piece] * 2}, 2
        )
    ]
    assert steps == [
        (0, 0, single_piece),
        (0, 1, single_piece),
        (1, 0, multi_piece),
        (1, 1, multi_piece),
    ]


def test_handles_empty_input_and_rejects_invalid_context_lengths(spark, encoder):
    assert pack_documents(table(spark, TEXT_SCHEMA, []), encoder).collect() == []
    with pytest.raises(ValueError, match="divide the longest"):
        pack_documents(table(spark, TEXT_SCHEMA, []), encoder, contexts=[48, 64])


def test_query_returns_checksum_of_each_piece(spark, small_dir, byte_tokenizer):
    pieces = packed_documents(spark, small_dir).toPandas()
    assert_gapless_and_full(pieces)
    pieces_by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for doc in read_parquet_rows(small_dir, "documents"):
        doc_pieces = pieces_by_doc.pop(doc["doc_id"])
        encoding = byte_tokenizer.encode(doc["text"], add_special_tokens=False)
        token_ids = np.array([*encoding.ids, 0], "<u4")
        token_slices = np.split(token_ids, doc_pieces["start"][1:])
        assert list(doc_pieces["ids_crc32"]) == list(map(zlib.crc32, token_slices))
        assert list(doc_pieces["length"]) == list(map(len, token_slices))
    assert not pieces_by_doc


def test_pool_spanning_multiple_batches_preserves_all_tokens(
    spark, encoder, byte_tokenizer
):
    text = generate_text(random.Random(1), 3_000)
    token_ids = np.array(
        [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
    )
    num_docs = 3 * SLICE_BYTES // token_ids.nbytes
    docs_df = table(spark, TEXT_SCHEMA, [(doc_id, text) for doc_id in range(num_docs)])
    pieces = pack_documents(docs_df, encoder).toPandas().sort_values("start")
    assert pieces["sequence_id"].max() < IDS_PER_POOL
    reassembled = [
        b"".join(doc_pieces["ids"]) for _, doc_pieces in pieces.groupby("doc_id")
    ]
    assert reassembled == [token_ids.tobytes()] * num_docs


def test_single_shuffle_distributes_pools_evenly_across_tasks(spark, encoder, capsys):
    docs_df = table(
        spark,
        TEXT_SCHEMA,
        [(doc_id, "some text") for doc_id in range(600 * POOLS_PER_TASK)],
    )
    pieces_df = pack_documents(docs_df, encoder, pool_bytes=1_000)
    pieces_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assignments_df = pieces_df.select(
        F.spark_partition_id(), F.expr(f"sequence_id DIV {IDS_PER_POOL}")
    )
    pools_by_task = Counter(task for task, _ in set(assignments_df.collect()))
    assert pools_by_task == dict.fromkeys(range(6), POOLS_PER_TASK)
