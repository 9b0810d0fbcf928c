from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from rollwatch.sources.workspace import materialize
from tests.building import make_arrow_table
from tests.comparing import assert_rows
from tests.llm.corpus import (
    SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)

RESULT_COLUMNS = ["doc_id", "n_tokens", "ids", "decoded"]


def test_each_stage_transforms_previous_stage_output(spark, word_tokenizer):
    clean_rows = [
        (1000 + n, make_random_text(1000 + n, 1500), "en", "web" if n % 9 else "wiki")
        for n in range(90)
    ]
    rows = [
        (doc_id, f"{text}\nAccept cookies", *rest) for doc_id, text, *rest in clean_rows
    ]
    rows += make_edge_case_rows() + [
        (2000, "buy it now " * 40, "en", "web"),
        (2001, clean_rows[1][1], "en", "wiki"),
        (2002, clean_rows[2][1].replace("a", "A"), "en", "wiki"),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, ""), name).frame
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    unique_ids = Counter([*range(1000, 1090), 2, 3, -4, 2**62 + 1])
    assert ids_by_stage["quality_rules"] == unique_ids + Counter(
        [2001, 2002, None, 3, 3]
    )
    assert ids_by_stage["exact_dedup"] == unique_ids + Counter([2002])
    assert ids_by_stage["simhash_near_dedup"] == unique_ids
    assert (
        ids_by_stage["source_mixing"] - unique_ids
        and unique_ids - ids_by_stage["source_mixing"]
    )
    sampled_rows = docs_df.collect()
    assert all(
        "cookies" not in row.text and row.n_chars == len(row.text)
        for row in sampled_rows
    )
    expected = [(row.doc_id, word_tokenizer.ids(row.text)) for row in sampled_rows]
    expected = [
        (doc_id, len(ids), ids, word_tokenizer.text(ids)) for doc_id, ids in expected
    ]
    assert_rows(encode(spark, docs_df, ""), expected)


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    pq.write_table(make_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == RESULT_COLUMNS and result_df.isEmpty()
    labels = {
        path.name.rpartition("_")[0]
        for path in set(checkpoint_dir.glob("*")) - existing_paths
    }
    assert labels - {"library"} == {"bpe_encoding"}
