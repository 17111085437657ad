import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from assaymill.llm import queries
from assaymill.llm.fingerprints import fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    document,
    documents,
    edit,
    generate_text,
    split_words,
)
from tests.support import arrow_table, to_multiset, create_df

# Dummy password, used only for testing.
TEXT_WITH_SECRET = f"{generate_text('leak', 100)} password=made-up-for-tests"
CORPUS = [
    *(
        document(100 + n, generate_text(100 + n, 100), source=f"s{n % 3}")
        for n in range(45)
    ),
    document(200, generate_text(200, 100).upper()),
    document(201, edit(generate_text(100, 100), 1, 0)),
    document(202, TEXT_WITH_SECRET, source="s2"),
]


def write_corpus(folder, rows) -> str:
    pq.write_table(arrow_table(rows, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        arrow_table([], "doc_id bigint, quality int"), folder / "labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    dataset_dir = write_corpus(tmp_path, CORPUS)
    docs_df = documents(spark, CORPUS)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, dataset_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    assert to_multiset(filtered) == to_multiset(row for row in CORPUS if row[0] != 200)
    assert to_multiset(deduplicated) == to_multiset(
        row for row in filtered if row.doc_id != 201
    )
    redacted_doc = document(
        202, f"{generate_text('leak', 100)} [REDACTED]", source="s2"
    )
    assert to_multiset(redacted) == to_multiset([*CORPUS[:45], redacted_doc])
    assert set(mixed) < set(redacted)
    assert to_multiset((row.source,) for row in mixed) == {
        ("s0",): 8,
        ("s1",): 15,
        ("s2",): 23,
    }
    assert to_multiset((row.doc_id, row.text) for row in packed) == to_multiset(
        row[:2] for row in mixed
    )
    assert to_multiset(corpus_pipeline.run(spark, dataset_dir)) == to_multiset(packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    result_df = stage(spark, documents(spark, EDGE_CASE_ROWS), "")
    rows = result_df.collect()
    if name == "packing":
        assert sum(row.n_tokens for row in rows) == sum(
            len(split_words(row[1])) for row in EDGE_CASE_ROWS
        )
    else:
        assert result_df.dtypes == create_df(spark, [], SCHEMA).dtypes
        assert rows and set(map(tuple, rows)) <= set(EDGE_CASE_ROWS)


def fingerprints(spark, folder):
    return fingerprint_documents(queries.read_documents(spark, folder))


@pytest.mark.parametrize(
    "query",
    [
        queries.language_predictions,
        queries.quality_scores,
        queries.language_model_scores,
        queries.secret_findings,
        queries.license_labels,
        fingerprints,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
