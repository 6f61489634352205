"""Store a tokenised corpus as files of directly addressable codes, in ascending document id order.

A corpus folder contains the data files in ``codes/`` and a Parquet ``manifest`` that lists each
file with its offset in the global token stream. Every task attempt writes to unique file names, and
Spark commits only the manifest rows of successful attempts, so a failed or duplicated task cannot
corrupt the corpus. The folder must be accessible to ``pyarrow.fs`` on the executors: a mounted
path, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    sequence,
    shiftright,
    xxhash64,
)

from tracktill.llm.addressable_codes import (
    CHUNK_WIDTHS,
    CodeFileReader,
    serialize_code_file,
)
from tracktill.llm.arrays import (
    to_binary,
    to_list_array,
    dictionary_encode,
    lengths_to_offsets,
    run_length_encode,
)
from tracktill.llm.pieces import ENCODING_CHUNK_BYTES, LibraryEncoder, read_tokenizer
from tracktill.llm.tasks import Batches, rebatch_by_bytes, sanitise_text
from tracktill.operators.ranking import with_running_sums
from tracktill.scratch import Workspace
from tracktill.sources.files import Folder

TOKENS_PER_FILE = 1 << 22
FILES_PER_TASK = 8

# Positions are matched to files with an equi-join on buckets of 2**STRETCH_BITS tokens.
STRETCH_BITS = 22

FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, bytes long"
)


def _resolve_codes_folder(corpus_uri: str) -> tuple[FileSystem, str]:
    corpus_uri = re.sub("^s3a:", "s3:", corpus_uri)
    return FileSystem.from_uri(quote(f"{corpus_uri}/codes", safe="/:@"))


def _group_into_files(
    batches: Iterable[pa.RecordBatch], tokens_per_file: int
) -> Iterator[pa.Table]:
    """Yield one table per file, ending each with the document that reaches ``tokens_per_file``."""
    buffered_batches = []
    remaining_tokens = tokens_per_file
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            num_docs = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffered_batches.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_docs - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
                remaining_tokens = tokens_per_file
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _write_file(
    corpus_uri: str, docs: pa.Table, eos_id: int, widths: Sequence[int]
) -> dict:
    """Write the documents to a uniquely named file and return its metadata for the manifest."""
    doc_ids = docs["doc_id"].to_numpy()
    token_lists = docs["ids"].combine_chunks()
    lengths = token_lists.value_lengths().to_numpy()
    token_ids = np.insert(token_lists.flatten().to_numpy(), np.cumsum(lengths), eos_id)
    fs, codes_dir = _resolve_codes_folder(corpus_uri)
    fs.create_dir(codes_dir)
    file_name = f"{doc_ids[0]:020d}-{uuid.uuid4().hex}.dac"
    with fs.open_output_stream(f"{codes_dir}/{file_name}") as file:
        bytes_written = sum(
            map(
                file.write,
                serialize_code_file(
                    doc_ids, lengths_to_offsets(lengths + 1), token_ids, widths
                ),
            )
        )
    return {
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": len(token_ids),
        "bytes": bytes_written,
    }


def write_tokens(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    widths: Sequence[int] = (8, 4),
    tokens_per_file: int = TOKENS_PER_FILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text in full, append ``eos_id``, and write the token ids to a new ``folder``.

    ``tokenizer_path`` points to any ``tokenizers`` JSON file. ``widths`` are the bits per chunk at
    each level; the last width applies to all further levels. Returns the manifest, with one row per
    ``file``: its first and last document ids, ``n_tokens``, ``bytes`` and its ``start`` offset in
    the global token stream.

    A null or empty text is encoded as just ``eos_id``. Rows with a null id cannot be ordered and
    are dropped. Rows with duplicate ids are all written, consecutively. Other columns are ignored,
    and empty input gives an empty manifest. Raises ``FileExistsError`` if the folder already
    contains a corpus.
    """
    if not widths or not set(widths) <= set(CHUNK_WIDTHS) or not 0 <= eos_id < 2**31:
        raise ValueError(
            f"Widths must be among {CHUNK_WIDTHS}, and the end id a non-negative int"
        )
    target = Folder(docs.sparkSession, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{target.address} already holds a corpus")
    corpus_uri = target.address
    encoder = LibraryEncoder(read_tokenizer(tokenizer_path))

    def write_files(batches: Batches) -> Batches:
        encoded_batches = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
            for batch in rebatch_by_bytes(batches, ENCODING_CHUNK_BYTES)
        )
        for file_index, file_docs in enumerate(
            _group_into_files(encoded_batches, tokens_per_file)
        ):
            file_order = {"task": TaskContext.get().partitionId(), "turn": file_index}
            yield pa.RecordBatch.from_pylist(
                [_write_file(corpus_uri, file_docs, eos_id, widths) | file_order]
            )

    # The text hash breaks ties between duplicate ids and lets them span several range partitions.
    sort_keys = ["doc_id", xxhash64("text")]
    file_metadata = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitise_text(text_col).alias("text"),
        )
        .filter(isnotnull("doc_id"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_files, f"{FILE_SCHEMA}, task long, turn long")
    )
    with Workspace(docs.sparkSession) as workspace:
        files = with_running_sums(
            workspace.keep(file_metadata), ["task", "turn"], end=col("n_tokens")
        )
        files = files.withColumn("start", col("end") - col("n_tokens"))
        files.drop("task", "turn", "end").write.parquet(f"{corpus_uri}/manifest")
    return manifest(docs.sparkSession, corpus_uri)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{FILE_SCHEMA}, start long").parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``packed``, a binary value of little-endian uint32 integers.
    """
    corpus_uri = Folder(spark, folder).address

    def read_files(batches: Batches) -> Batches:
        fs, codes_dir = _resolve_codes_folder(corpus_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{codes_dir}/{entry['file']}") as file:
                reader = CodeFileReader(file)
                (doc_ids, offsets), values = reader.documents(), reader.all_ids()
            if packed:
                token_ids = to_binary(values, offsets).cast(pa.binary())
            else:
                token_ids = to_list_array(values.view(np.int32), offsets)
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = manifest(spark, corpus_uri).select("file", "start")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files.repartition(num_partitions).mapInArrow(read_files, schema)


def tokens_at(
    positions: DataFrame, folder: str, position_col: str = "position"
) -> DataFrame:
    """Look up the ``token_id`` at each distinct global ``position``, using random access.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    corpus_uri = Folder(spark, folder).address

    def look_up_tokens(batches: Batches) -> Batches:
        fs, codes_dir = _resolve_codes_folder(corpus_uri)
        for batch in batches:
            file_indices, file_names = dictionary_encode(batch["file"])
            run_offsets = lengths_to_offsets(run_length_encode(file_indices)[1])
            for file_name, run_start, run_stop in zip(
                file_names.to_pylist(), run_offsets, run_offsets[1:]
            ):
                lookups = batch[run_start:run_stop]
                with fs.open_input_file(f"{codes_dir}/{file_name}") as file:
                    reader = CodeFileReader(file)
                    token_ids = pa.array(
                        [reader[offset] for offset in lookups["within"].to_pylist()],
                        pa.int32(),
                    )
                yield pa.record_batch(
                    {"position": lookups["position"], "token_id": token_ids}
                )

    start = col("start")
    end = col("start") + col("n_tokens")
    buckets = sequence(
        shiftright(start, STRETCH_BITS), shiftright(end - 1, STRETCH_BITS)
    )
    position = col("position")
    return (
        positions.select(col(position_col).cast("long").alias("position"))
        .distinct()
        .withColumn("stretch", shiftright(position, STRETCH_BITS))
        .join(
            manifest(spark, corpus_uri).withColumn("stretch", explode(buckets)),
            "stretch",
        )
        .filter((start <= position) & (position < end))
        .select("file", position, (position - start).alias("within"))
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id int")
    )
