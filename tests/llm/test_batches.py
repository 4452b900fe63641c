"""Tests for rebatching a task's input Arrow batches by size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from geneweft.llm.batches import rebatch_by_size

SIZE_LISTS = st.lists(st.none() | st.integers(0, 3000), max_size=30)


@settings(database=None, deadline=None, derandomize=True)
@given(SIZE_LISTS, st.integers(1, 9))
def test_batches_are_bounded_and_independent_of_input_batching(sizes, rows_per_batch):
    texts = [None if size is None else "x" * size for size in sizes]
    table = pa.table({"text": pa.array(texts, pa.string())})
    from_single_batch, from_small_batches = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_size(table.to_batches(max_rows), 1000)
        ]
        for max_rows in (None, rows_per_batch)
    )
    assert (
        from_single_batch == from_small_batches and sum(from_single_batch, []) == texts
    )
    assert all(0 < len(batch) <= 8 for batch in from_single_batch)
    assert all(
        sum(len(text or "") for text in batch[:-1]) <= 1000
        for batch in from_single_batch
    )
