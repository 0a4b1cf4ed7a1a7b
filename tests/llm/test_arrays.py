import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm.arrays import rebatch_by_size


@settings(deadline=None, database=None, derandomize=True)
@given(batches=st.lists(st.lists(st.text(max_size=40), max_size=8), max_size=8))
def test_rebatch_preserves_values_and_order(batches):
    rebatched = list(
        rebatch_by_size((pa.array(batch, pa.string()) for batch in batches), 32)
    )
    assert [text for batch in rebatched for text in batch.to_pylist()] == sum(
        batches, []
    )
    assert all(len(batch) for batch in rebatched)


def test_rebatch_merges_small_batches_and_splits_large_ones():
    texts = pa.array(["x" * 100] * 200)
    for batches in ([texts], [texts[i : i + 1] for i in range(len(texts))]):
        *full_batch_sizes, _ = (len(batch) for batch in rebatch_by_size(batches, 2_000))
        assert full_batch_sizes and all(
            18 <= num_rows <= 25 for num_rows in full_batch_sizes
        )
