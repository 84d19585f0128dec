"""Tests for the array and block utilities that operators use to exchange data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from tests.support import get_final_plan
from tillflow.llm.blocks import (
    BlockStore,
    pack_column,
    rebatch,
    sort_hashes,
    unpack_column,
)


@pytest.mark.parametrize(
    "dtype", [np.bool_, np.uint8, np.int32, np.int64, np.uint64, np.float64]
)
@pytest.mark.parametrize(
    "bounds", [[0], [0, 0], [0, 1, 3], [0, 900], [0, 2, 2, 66, 578, 579, 5000]]
)
def test_pack_column_round_trips_small_and_large_arrays(dtype, bounds):
    values = (np.arange(2 * bounds[-1]) ** 4).astype(dtype)[::2]
    column = pack_column(values, np.array(bounds))
    for offset in range(min(len(bounds), 2)):
        actual, actual_bounds = unpack_column(
            pa.chunked_array([column[offset:]]), dtype
        )
        assert actual.tolist() == values[bounds[offset] :].tolist()
        assert (actual_bounds + bounds[offset]).tolist() == bounds[offset:]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sorts_hashes_differing_only_in_low_bits(values):
    sorted_hashes, sort_indices = sort_hashes(np.array(values, np.uint64))
    assert sorted_hashes.tolist() == sorted(values)
    assert sort_indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_rebatch_limits_batch_size_except_for_oversized_rows():
    texts = ["x" * 100] * 300 + ["y" * 50_000] + ["z"] * 10
    batches = list(rebatch([pa.record_batch({"text": texts})], 5000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes < 5500 or len(batch) == 1 for batch in batches)


def test_map_with_routes_side_input_without_shuffling_blocks(spark):
    blocks = BlockStore(documents(spark, [(n, "word " * 50) for n in range(200)]), 5000)
    sizes_df = blocks.map(lambda rows: pa.table({"size": [len(rows)]}), "size long")
    result_df = blocks.map_with(
        sizes_df,
        lambda rows, side_input: pa.table(
            {"ok": [side_input["size"].to_pylist() == [len(rows)]]}
        ),
        "ok boolean",
    )
    assert get_final_plan(result_df).count("Exchange") == 1
    assert result_df.filter("ok").count() == blocks.count > 9
