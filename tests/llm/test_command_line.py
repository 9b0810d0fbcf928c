from rollwatch.llm.__main__ import main


def test_query_writes_one_row_per_document(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    output_dir = tmp_path / "groups"
    main(["exact_duplicate_groups", f"--data={data_dir}", f"--output={output_dir}"])
    docs_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert spark.read.parquet(str(output_dir)).count() == docs_df.count()
