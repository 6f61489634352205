"""Queries that run each corpus operator on a folder of Parquet tables.

The folder contains ``<table>.parquet`` for each table used: ``documents`` (doc_id, text, lang),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). One fold of the documents, marked ``held_out``, is
excluded from training and reserved for evaluation. Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from tracktill.llm import (
    bpe,
    chats,
    decontamination,
    language_model,
    languages,
    near_duplicates,
    quality,
    search,
    sharding,
    token_files,
)
from tracktill.scratch import materialize, new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark item, word for word or with other parameters."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, items)


def token_file_index(
    spark: SparkSession, folder: str, output: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), output, end_id)
    tokens = token_files.read_tokens(spark, output, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier trained on four fifths of the labels."""
    held_out = _in_fold(0, 5)
    docs = read_table(spark, folder, "documents")
    doc_stats = materialize(
        quality.with_statistics(docs).select("doc_id", "statistics")
    )
    model = quality.fit(
        doc_stats, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    scored = quality.with_scores(doc_stats, model).withColumn("predicted", predicted)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_embeddings(
    spark: SparkSession, folder: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` corpus matches for each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return search.top_k(embeddings.filter(col("vec_id") % every == 0), embeddings, k)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six sevenths of the corpus."""
    held_out = _in_fold(2, 7)
    docs = read_table(spark, folder, "documents")
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one.

    The ``law`` column reports this balancing guarantee as ``rows``. Assignments depend on the other
    documents, so ``grown_shard`` cannot be derived from the id alone and is always null.
    """
    text = coalesce("text", lit(""))
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(doc_metadata, shards)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations in ChatML, dropping any that are a prefix of another."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    held_out = _in_fold(2, 4)
    docs = read_table(spark, folder, "documents")
    predictions = languages.with_language(docs, languages.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
