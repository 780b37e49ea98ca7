"""Test the built-in reports and the pipeline on sample and synthetic corpora."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text


@pytest.mark.parametrize(
    "name",
    ["repeated_substrings", "archived_pages", "benchmark_overlap", "common_lines"],
)
def test_report_matches_reference_sql(spark, data_root, name):
    corpus_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, str(corpus_dir)), expected)


def write_corpus(corpus_dir, docs=(), labels=(), items=()):
    tables = {
        "documents": (docs, {"doc_id": pa.int64(), "text": pa.string()}),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    base_texts = {n: generate_text(rng, 300) for n in range(100)}
    footer = generate_text(rng, 15)
    benchmark_text = generate_text(rng, 20)
    texts = {
        **base_texts,
        **{n: f"{base_texts[n]} zonk" for n in range(20)},
        **{n: f"{base_texts[n]}\n{footer}" for n in range(20, 26)},
        30: f"{base_texts[30]} ({benchmark_text})",
        41: base_texts[40].upper(),
    }
    write_corpus(
        tmp_path,
        texts.items(),
        [(n, 1, int(n < 20)) for n in range(5, 100)],
        [(1, benchmark_text)],
    )
    docs_df = documents(spark, [*texts.items(), *EDGE_CASE_DOCS])
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_changes = [
        {n: None for n in range(20)},
        {n: base_texts[n] for n in range(20, 25)},
        {41: None},
        {30: f"{base_texts[30]} ()"},
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        result_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows = result_df, result_df.collect()
        texts = {n: text for n, text in (texts | changes).items() if text}
        assert {
            row.doc_id: row.text for row in rows if row.doc_id in base_texts
        } == texts
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert (
        packed_df.filter("start = 0").count()
        == len(rows)
        == len(texts) + len(EDGE_CASE_DOCS) - 4
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
