"""Test that the CLI saves a query's result alongside the files the query writes."""

from tracktill.llm.__main__ import main
from tracktill.llm.token_files import read_tokens


def test_writes_token_files_and_index_to_output_dir(spark, sample, output):
    main(["token_file_index", "--input", sample, "--output", output])
    num_docs = spark.read.parquet(f"{sample}/documents.parquet").count()
    assert spark.read.parquet(f"{output}/result").count() == num_docs
    assert read_tokens(spark, f"{output}/files").count() == num_docs
