from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rollwatch.llm.queries import token_file_contents
from rollwatch.llm.token_files import (
    ShardLayout,
    join_planes,
    read_token_files,
    split_planes,
    write_token_files,
)
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpus import make_documents_df, make_random_text, load_sample_rows


def serialize_token_ids(tokenizer, text: str | None, eos_id: int = 0) -> bytes:
    return np.array([*tokenizer.ids(text), eos_id], "<u4").tobytes()


def test_split_planes_extracts_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0103, 0x010101])
    assert split_planes(ids, 8).tolist() == [[2, 3, 1], [1, 1, 1], [0, 0, 1], [0, 0, 0]]
    assert split_planes(ids, 1)[[0, 1, 8, 16], 0].tolist() == [
        0b110,
        0b011,
        0b111,
        0b100,
    ]


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_split_and_join_planes_round_trip(ids, plane_bits):
    assert (
        join_planes(
            split_planes(np.array(ids), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, byte_tokenizer, mixed_rows, plane_bits
):
    output_dir = tmp_path / "50% of [all]"
    layout = ShardLayout(1001, plane_bits, shard_ids=8000)
    docs_df = make_documents_df(spark, mixed_rows)
    write_token_files(docs_df, str(output_dir), byte_tokenizer.path, 70_000, layout)
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (row[0], serialize_token_ids(byte_tokenizer, row[1], 70_000))
        for row in mixed_rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]
    *offsets, total_tokens = accumulate(
        (row.n_tokens for row in stored_rows), initial=0
    )
    assert [row.start for row in stored_rows] == offsets
    shards = list((output_dir / "shards").iterdir())
    assert (
        len(shards) > 8
        and sum(shard.stat().st_size for shard in shards) < 3 * total_tokens
    )


def test_range_read_skips_other_chunks_and_full_read_detects_corruption(
    spark, tmp_path, byte_tokenizer
):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.shuffle.partitions", 1)
    docs_df = make_documents_df(
        session, [(doc_id, make_random_text(doc_id, 100)) for doc_id in range(20)]
    )
    write_token_files(
        docs_df, output_dir, byte_tokenizer.path, layout=ShardLayout(chunk_ids=256)
    )
    expected = (
        read_token_files(session, output_dir)
        .filter("start BETWEEN 500 AND 1499")
        .collect()
    )
    (shard,) = (tmp_path / "tokens" / "shards").iterdir()
    # The last frame is deliberately corrupted for the test.
    shard.write_bytes(shard.read_bytes()[:-4] + b"oops")
    assert (
        expected
        and read_token_files(session, output_dir, 500, 1500).collect() == expected
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(session, output_dir).collect()


def test_megabyte_word_is_written_without_truncation(spark, tmp_path, byte_tokenizer):
    word = make_random_text(1, 200_000).replace(" ", "")
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, [(1, word)]), output_dir, byte_tokenizer.path
    )
    (stored_row,) = read_token_files(spark, output_dir).collect()
    assert np.frombuffer(stored_row.ids, "<u4").tolist() == [
        *byte_tokenizer.ids(word),
        0,
    ]


def test_query_matches_reference_tokenizer(spark, sample_data, byte_tokenizer):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(load_sample_rows(sample_data)):
        serialized_ids = serialize_token_ids(byte_tokenizer, text)
        expected.append(
            (doc_id, offset, len(serialized_ids) // 4, crc32(serialized_ids))
        )
        offset += len(serialized_ids) // 4
    assert_rows(token_file_contents(spark, str(sample_data / "sf0.001")), expected)


def test_empty_input_creates_output_that_cannot_be_overwritten(
    spark, tmp_path, byte_tokenizer
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(make_documents_df(spark, []), output_dir, byte_tokenizer.path)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output_dir, byte_tokenizer.path)
