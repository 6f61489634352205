"""Test that each pipeline stage drops exactly the bad rows injected for it."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    generate_text,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm.pieces import read_tokenizer
from tracktill.llm.queries import read_table
from tracktill.scratch import materialize, create_local_dataframe

CLEAN, DEBRIS = range(150), range(150, 200)
WORDLESS = (200, 201, 202)
COPIES = (203, 204)
LEAKING = (205,)


def write_corpus(
    data_dir, docs: list[dict], labels: list[dict], benchmark_items: list[dict]
) -> str:
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, fields) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus of clean, low-quality, wordless, duplicate and contaminated rows."""
    rng = random.Random(1)
    languages = [("en", "de")[doc_id % 2] for doc_id in range(206)]
    texts = [
        generate_text(rng, rng.randint(100, 300), language) for language in languages
    ]
    benchmark_text = generate_text(rng, 25)
    texts[150:200] = [text.replace(" ", " ### ") for text in texts[150:200]]
    texts[200:] = [
        None,
        "",
        "1 2 3",
        texts[1],
        f"{texts[2]} again",
        f"{texts[205]} {benchmark_text}",
    ]
    docs = [
        {
            "doc_id": doc_id,
            "text": texts[doc_id],
            "lang": languages[doc_id] if doc_id else None,
        }
        for doc_id in range(206)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
        for doc_id in range(200)
        if doc_id % 3
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        data_dir, [*docs, docs[7]], labels, [{"item_id": 1, "text": benchmark_text}]
    )


def test_each_stage_drops_only_expected_rows(spark, planted):
    docs = with_conflicting_columns(read_table(spark, planted, "documents"))
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(206))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [WORDLESS, DEBRIS, COPIES, LEAKING]
    ):
        docs = materialize(stage(spark, docs, planted))
        remaining_ids -= set(dropped_ids)
        texts = {row.doc_id: row.text for row in docs.collect()}
        assert (docs.dtypes, set(texts)) == (expected_dtypes, remaining_ids)

    reference_tokenizer = Tokenizer.from_str(read_tokenizer(None))
    encoded = sorted(corpus_pipeline.STAGES[-1][1](spark, docs, planted).collect())
    expected = [
        (doc_id, reference_tokenizer.encode(texts[doc_id]).ids, True)
        for doc_id in CLEAN
    ]
    assert [(row.doc_id, row.ids, row.lossless) for row in encoded] == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_null_ids_and_long_texts(spark, planted, name):
    docs = read_table(spark, planted, "documents")
    edge_case_rows = [
        (None, generate_text(random.Random(2), 200), "en"),
        (900, generate_long_text(), None),
    ]
    docs = docs.unionByName(create_local_dataframe(spark, edge_case_rows, docs.schema))
    output_ids = {
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](spark, docs, planted).collect()
    }
    assert {*CLEAN, None, 900} <= output_ids


def test_end_to_end_run_keeps_only_clean_documents(spark, planted):
    encoded = corpus_pipeline.run(spark, planted).collect()
    assert sorted(row.doc_id for row in encoded) == list(CLEAN)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()
