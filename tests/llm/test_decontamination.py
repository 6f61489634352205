"""Test that injected synthetic benchmark questions are detected and near misses are not."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_long_text,
    with_conflicting_columns,
)
from tracktill.llm import decontamination, queries
from tracktill.llm.decontamination import drop_contaminated, find_contamination
from tracktill.llm.templates import TOKEN_KINDS, tokenize
from tracktill.scratch import create_local_dataframe

QUESTION_TEMPLATE = "{} walks {} {} with {} and then {} runs {} {} more while {} rests, so how far did {} go?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 3, "miles", "Ann", "Tom"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Éva", "1,200.5", "km", "Raj", "Éva", "1,200.5", "km", "Raj", "Éva"
)
SHORT_QUESTION = "what is the capital of cheese"
BENCHMARK_ITEMS = [
    *[(item_id, QUESTION) for item_id in (1, 1, 6)],
    (2, SHORT_QUESTION),
    (3, "too short"),
    (4, None),
    (5, "1 2 3 4 5 6 7 8 9"),
]

CONTAMINATION_CASES = {
    "copy": (QUESTION, (1, "verbatim")),
    "other case and spacing": (QUESTION.upper().replace(" ", " -\n"), (1, "verbatim")),
    "other parameters": (QUESTION_VARIANT, (1, "reparameterised")),
    "number words": (QUESTION.replace("3", "seven").lower(), (1, "reparameterised")),
    "a word put in": (
        QUESTION.replace("miles more", "miles uphill more"),
        (1, "verbatim"),
    ),
    "the larger part": (QUESTION[: QUESTION.index("rests")], (1, "verbatim")),
    "a short item": (f"{SHORT_QUESTION}?", (2, "verbatim")),
    "the same numbers": ("1, 2, 3, 4, 5, 6, 7, 8, 9", (5, "verbatim")),
    "one person split up": (
        QUESTION_TEMPLATE.format("Al", 5, "km", "Bo", "Cy", 9, "km", "Di", "Ed"),
        None,
    ),
    "two people merged": (QUESTION.replace("Ann", "Tom"), None),
    "units of another kind": (QUESTION.replace("miles", "dollars"), None),
    "a common phrase": ("and then Tom runs", None),
    "too short to tell": ("too short", None),
    "any table of numbers": ("9 8 7 6 5 4 3 2 1", None),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


def make_contamination_texts() -> list[str]:
    rng = random.Random(1)
    return [
        f"{generate_text(rng, 30, 'de')} {text} {generate_text(rng, 30)}"
        for text, _ in CONTAMINATION_CASES.values()
    ]


@pytest.fixture(scope="module")
def matches(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(make_contamination_texts())] * 2)
    )
    return find_contamination(docs, benchmark(spark)).collect()


def test_tokenize_assigns_token_kinds():
    tokens = tokenize(
        pa.array(["", "Ann paid $1,250.50 for 3kg, TWO cups. 4", "5 漢字"])
    )
    assert tokens.offsets.tolist() == [0, 0, 10, 13]
    expected = (
        "name word money number word number mass number volume number number word word"
    )
    assert [TOKEN_KINDS[kind] for kind in tokens.kinds] == expected.split()


@pytest.mark.parametrize("case", CONTAMINATION_CASES)
def test_classifies_contamination_case(matches, case):
    actual = [
        (row.item_id, row.match)
        for row in matches
        if row.doc_id == list(CONTAMINATION_CASES).index(case)
    ]
    assert actual == (
        [CONTAMINATION_CASES[case][1]] if CONTAMINATION_CASES[case][1] else []
    )


def test_byte_span_covers_matched_question(matches):
    (row,) = [
        row
        for row in matches
        if row.doc_id == list(CONTAMINATION_CASES).index("other parameters")
    ]
    assert (row.matched_tokens, row.coverage, row.slot_consistency) == (22, 1.0, 1.0)
    text_bytes = make_contamination_texts()[row.doc_id].encode()
    assert text_bytes[
        row.start_byte : row.stop_byte
    ].decode() == QUESTION_VARIANT.rstrip("?")


def test_saturated_filter_does_not_change_matches(spark, matches, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1)
    matches_df = find_contamination(
        documents(spark, enumerate(make_contamination_texts())), benchmark(spark)
    )
    assert sorted(matches_df.collect()) == sorted(matches)


def test_filters_edge_case_and_long_texts_regardless_of_doc_id(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "clean"),
        (20, "clean"),
    ]
    contaminated_rows = [
        (None, QUESTION),
        (20, QUESTION_VARIANT),
        (21, f"{generate_long_text()} {QUESTION}"),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    filtered_df = drop_contaminated(docs, benchmark(spark, [(None, QUESTION)]))
    assert filtered_df.schema == docs.schema
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), clean_rows)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    ).isEmpty()


def test_sample_corpus_agrees_with_substring_search(spark, sample):
    def read_words_by_id(table: str, id_column: str) -> dict[int, list[str]]:
        rows = pq.read_table(f"{sample}/{table}.parquet").to_pylist()
        return {row[id_column]: re.findall(r"\w+", row["text"].lower()) for row in rows}

    docs = {
        doc_id: f" {' '.join(words)} "
        for doc_id, words in read_words_by_id("documents", "doc_id").items()
    }
    items = read_words_by_id("benchmark", "item_id")
    full_matches = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if f" {' '.join(items[item_id])} " in docs[doc_id]
    }
    actual = set(
        collect_rows(queries.benchmark_leaks(spark, sample), "doc_id", "item_id")
    )
    assert full_matches and full_matches <= actual
    for doc_id, item_id in actual - full_matches:
        assert any(
            " ".join(items[item_id][start : start + 8]) in docs[doc_id]
            for start in range(len(items[item_id]) - 7)
        )
