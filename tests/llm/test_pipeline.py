"""Test that each stage removes exactly the bad documents injected for it. Toxic and low-quality text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, table, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(999, 30)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(40)}
BAD_DOCS_BY_STAGE = {
    "toxicity": {
        doc_id: f"{generate_text(doc_id, 100)} You stupid idiot."
        for doc_id in range(100, 112)
    },
    "quality": {
        doc_id: generate_text(doc_id, 100).replace(" ", "### ")
        for doc_id in range(200, 212)
    },
    "near_duplicates": {
        300: CLEAN_DOCS[0],
        301: CLEAN_DOCS[0],
        302: f"{CLEAN_DOCS[1]} Bake.",
    },
    "decontamination": {400: f"{generate_text(400, 70)} {BENCHMARK_ITEM}"},
}


def write_inputs(spark, folder, rows):
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "score label size seed copies row epoch pattern",
    )
    labels = [
        (
            n,
            int(n not in BAD_DOCS_BY_STAGE["quality"]),
            int(n in BAD_DOCS_BY_STAGE["toxicity"]),
        )
        for n, *_ in rows
    ]
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs_df


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with injected bad documents and return its directory and documents DataFrame."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | {
        doc_id: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, text in bad_docs.items()
    }
    rows = [
        (doc_id, text, None, ("books", None)[doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    return str(folder), write_inputs(spark, folder, rows)


def test_each_stage_removes_only_its_bad_documents(spark, planted, tmp_path):
    folder, docs_df = planted
    mix_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    expected = collect_sorted(docs_df)
    for stage, bad_docs in BAD_DOCS_BY_STAGE.items():
        expected = [row for row in expected if row[0] not in bad_docs]
        assert collect_sorted(OutputFolder(spark, tmp_path).read(stage)) == expected
    assert collect_sorted(mix_df.groupBy("source", "epoch").count()) == [
        (None, 1, 20),
        (None, 2, 7),
        ("books", 1, 13),
    ]
    assert all(
        row.text == CLEAN_DOCS[row.doc_id] and row.copies == "clash"
        for row in mix_df.collect()
    )


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("toxicity", [None, 501, 502, 503, 504, 504]),
        ("quality", [None, 501, 502, 503, 504, 504]),
        ("near_duplicates", [None, 501, 502, 503, 504]),
        ("decontamination", [None, 501, 502, 503, 504, 504]),
        ("mixing", [None, 503, 504, 504]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, planted, stage, expected):
    rows = [
        (None, generate_text(50)),
        (501, None),
        (502, ""),
        (503, generate_text(53, 50_000)),
        (504, generate_text(54)),
        (504, generate_text(54)),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, planted[0])
    assert [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")] == expected


@pytest.mark.parametrize("stage", ["toxicity", "quality"])
def test_fitted_stages_handle_edge_case_rows(spark, planted, stage):
    bad_text = next(iter(BAD_DOCS_BY_STAGE[stage].values()))
    edge_case_rows = [
        (None, CLEAN_DOCS[3]),
        (501, None),
        (502, ""),
        (503, generate_text(53, 50_000)),
        *[(504, CLEAN_DOCS[4]), (505, bad_text)] * 2,
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (*row, None, None, None)
            for row in [
                *(CLEAN_DOCS | BAD_DOCS_BY_STAGE[stage]).items(),
                *edge_case_rows,
            ]
        ],
    )
    counts_by_id = Counter(
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[stage](
            spark, docs_df, planted[0]
        ).collect()
    )
    assert (counts_by_id[None], counts_by_id[504], counts_by_id[505]) == (
        1,
        2,
        0,
    ) and counts_by_id[501] == counts_by_id[502]
    assert all(
        counts_by_id[doc_id] == (doc_id in CLEAN_DOCS)
        for doc_id in CLEAN_DOCS | BAD_DOCS_BY_STAGE[stage]
    )


def test_keeps_documents_tied_at_quality_threshold(spark, planted):
    tied_docs = dict.fromkeys(
        [*range(6), *range(200, 206)], generate_text(7, 100).replace(" ", "### ", 50)
    )
    texts = CLEAN_DOCS | BAD_DOCS_BY_STAGE["quality"] | tied_docs
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts.items()]
    )
    filtered_df = corpus_pipeline.drop_poor(spark, docs_df, planted[0])
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in CLEAN_DOCS | tied_docs
    ]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
