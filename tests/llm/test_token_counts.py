"""Test that batched merging of pre-tokens gives the same token counts as the SentencePiece library."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm import jobs
from orderpulse.llm.rows import read_corpus_table
from orderpulse.llm.token_counts import PieceModel, with_token_counts
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "<s>",
    "</s>",
    "<0x41>",
    "the",
    "ing",
    *"a=*梦ß\0",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library_count(model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(processor.encode(text))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=20).map(
            "".join
        ),
        max_size=6,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(model, library_count, texts):
    assert model.count(pa.array(texts, pa.large_string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_megabyte_without_whitespace_within_time_limit(model, library_count):
    text = "".join(random.Random(2).choices(["the", "in", "er", "at"], k=450_000))
    start_time = time.process_time()
    token_counts = model.count(pa.array([text], pa.large_string())).to_pylist()
    assert time.process_time() - start_time < 15 and token_counts == [
        library_count(text)
    ]


def test_counts_match_sentencepiece_for_long_runs(model, library_count):
    rng = random.Random(1)
    texts = [
        fragment * n_repeats
        for fragment in (" ", "a", "=", "ab", "the")
        for n_repeats in (*range(1, 40), 255, 256, 257, 3000)
    ]
    texts += [
        "".join(rng.choices("aeinrst", k=length)) for length in (200, 300, 20_000)
    ]
    assert model.count(pa.array(texts, pa.large_string())).to_pylist() == list(
        map(library_count, texts)
    )


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="spaces"):
        PieceModel.from_scores({"a": 0, " ": 0, "a ": 0})


def test_handles_edge_case_rows(spark, model, library_count):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, generate_text(1, 1000) * 800),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "n_tokens n_bytes other")
    actual = collect_sorted(
        with_token_counts(docs_df, model), "doc_id", "n_bytes", "n_tokens", "other"
    )
    assert actual == [
        (doc_id, len((text or "").encode()), library_count(text or ""), "clash")
        for doc_id, text in rows
    ]
    assert collect_sorted(with_token_counts(docs_df.limit(0), model)) == []


def test_job_counts_tokens_for_every_document(spark, medium_dir, library_count):
    docs = collect_sorted(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 4096)
        for doc_id, text in docs
    ]
    assert collect_sorted(jobs.token_counts(spark, medium_dir)) == expected
