"""Corpus pipeline: language and quality filters, deduplication, decontamination and BPE encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. The four filter stages preserve all
input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tracktill.llm import bpe, decontamination, languages, near_duplicates, quality
from tracktill.llm.queries import read_table
from tracktill.llm.tasks import sanitise_text
from tracktill.scratch import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the ``lang`` labels and keep texts likely to be in a known language.

    Rows are filtered on the prediction, not their own label. Texts that are null or contain no
    letters are dropped. If no row is labelled, all rows are dropped.
    """
    return languages.filter_by_language(docs, languages.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop texts scoring below 0.3.

    Null texts are scored as empty strings. If no document is labelled, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_from_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (lowest id), plus rows with no words or a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode texts (null as empty); return ``doc_id``, ``ids``, ``n_tokens``, ``lossless``."""
    return bpe.round_trip(docs).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitise_text("text")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
