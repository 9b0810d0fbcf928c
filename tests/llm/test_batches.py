import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollwatch.llm.batches import map_batches, pack_numbers, unpack_numbers
from rollwatch.llm.session import moved_to, create_isolated_session, tune_for_texts


@pytest.mark.parametrize("own_limit, limit", [(None, 2**22), ("1m", 2**20)])
def test_arrow_batches_of_long_texts_respect_byte_limit(spark, own_limit, limit):
    session, text_bytes = spark.newSession(), 2**16
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    texts_df = (
        tune_for_texts(session)
        .range(0, 200, 1, 1)
        .selectExpr(f"repeat('a', {text_bytes})")
    )

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    sizes = [
        n_rows for (n_rows,) in map_batches(texts_df, count_rows, "rows long").collect()
    ]
    assert sum(sizes) == 200 and max(sizes) <= limit // text_bytes


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = session.conf.getAll
    isolated = create_isolated_session(session)
    moved_df = map_batches(
        moved_to(isolated, session.range(4)), lambda batches: batches, "id long"
    )
    assert (
        moved_df.sparkSession is isolated and moved_to(session, moved_df).count() == 4
    )
    assert isolated.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.getAll == original_conf


@given(st.integers(0, 64).flatmap(lambda bits: st.lists(st.integers(0, 2**bits - 1))))
def test_bit_packing_is_compact_and_round_trips_at_any_width(numbers):
    packed = pack_numbers(np.array(numbers, np.uint64))
    assert unpack_numbers(packed, np.uint64).tolist() == numbers
    assert len(packed) <= 12 + len(numbers) * max(numbers, default=0).bit_length() / 8
