"""Test that full and random-access reads of token files match the tokenizers library exactly."""

import os
import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm import queries
from tracktill.llm.addressable_codes import (
    CHUNK_WIDTHS,
    CodeFileReader,
    serialize_code_file,
)
from tracktill.llm.pieces import read_tokenizer
from tracktill.llm.token_files import read_tokens, tokens_at, write_tokens
from tracktill.scratch import create_local_dataframe

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer(None))


def serialize_token_ids(ids, widths=(8, 4)) -> bytes:
    return b"".join(serialize_code_file([7], [0, len(ids)], np.array(ids), widths))


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), min_size=1, max_size=60),
    st.lists(st.sampled_from(CHUNK_WIDTHS), min_size=1, max_size=3),
    st.sampled_from([1, 40]),
)
@settings(max_examples=60, deadline=None)
def test_codes_round_trip(ids, widths, repeats):
    ids = ids * repeats
    reader = CodeFileReader(pa.BufferReader(serialize_token_ids(ids, widths)))
    assert reader.all_ids().tolist() == ids
    assert [reader[index] for index in range(0, len(ids), 7)] == ids[::7]


def test_single_id_lookup_reads_few_bytes():
    ids = np.random.default_rng(1).integers(4096, 50_000, 200_000)
    read_sizes = []

    class RecordingReader(pa.BufferReader):
        def read_at(self, size, position):
            read_sizes.append(size)
            return super().read_at(size, position)

    assert CodeFileReader(RecordingReader(serialize_token_ids(ids)))[199_999] == ids[-1]
    assert sum(read_sizes) < 256


def test_rejects_truncated_or_unrecognized_file():
    for invalid_bytes in (
        serialize_token_ids([1, 500, 9000])[:-1],
        b"something else entirely",
    ):
        with pytest.raises(ValueError, match="file of"):
            CodeFileReader(pa.BufferReader(invalid_bytes))


def test_edge_case_rows_round_trip_across_multiple_files(spark, output):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_text(rng, 60) for _ in range(40)),
    ]
    rows = [
        *zip(rng.sample(range(-50, 50), len(texts)), texts),
        (2**62, "x"),
        (2**62, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "has no place")]))
    files = write_tokens(docs, output, 50256, tokens_per_file=500).collect()
    assert len(files) > 10
    # Simulate an orphaned file from a task attempt whose executor was lost.
    shutil.copy(
        Path(output, "codes", files[0].file), Path(output, "codes", "abandoned.dac")
    )

    stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*REFERENCE_TOKENIZER.encode(text or "").ids, 50256]
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids
    assert sorted(collect_rows(read_tokens(spark, output))) == expected

    valid_positions = {
        *rng.sample(range(len(stream)), 200),
        len(stream) - 1,
        *(file.start for file in files),
    }
    positions_df = create_local_dataframe(
        spark, zip([*valid_positions, 0, None, -1, len(stream)]), "position long"
    )
    assert sorted(collect_rows(tokens_at(positions_df, output))) == [
        (pos, stream[pos]) for pos in sorted(valid_positions)
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, output, 50256)


def test_handles_empty_input(spark, output):
    assert write_tokens(documents(spark, []), output, 2).isEmpty()
    assert read_tokens(spark, output).isEmpty()


def test_supports_tokenizer_requiring_unsplit_text(spark, output):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_tokens(documents(spark, [(1, "Hello,   WORLD")]), output, 2, path)
    expected = (
        Tokenizer.from_file(path).encode("Hello,   WORLD", add_special_tokens=False).ids
    )
    assert collect_rows(read_tokens(spark, output), "ids") == [([*expected, 2],)]


def test_corpus_checksums_match_reference(spark, sample):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*REFERENCE_TOKENIZER.encode(row["text"]).ids, 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(queries.token_file_index(spark, sample))) == expected
