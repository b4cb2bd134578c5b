"""Tests for the end-to-end pipeline and for each query on empty tables. The corpus and its credential are synthetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapdiff.llm import queries
from snapdiff.sources.scratch import materialize
from tests.helpers import to_multiset
from tests.llm.helpers import line, with_clashing_columns

TEXT_WITH_SECRET = (
    f'{line("leak", 30)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
)
CLEAN_DOCS = [
    *((n, line(n, 40)) for n in range(60)),
    (None, line(None, 40)),
    (70, None),
    (71, ""),
    (72, line(72, 30_000)),
]
TOXIC_DOCS = [(n, f"{line(n, 40)} gronk") for n in range(100, 130)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1].upper()),
    (201, f"{CLEAN_DOCS[2][1]} more"),
]
CONTAMINATED_DOCS = [(300, f"{line(300, 40)} {line('item', 20)}")]


def write_corpus(output_dir, schema_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(corpus_dir, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"), corpus_dir)


def test_each_stage_changes_only_targeted_rows(spark, corpus_dir, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        (400, TEXT_WITH_SECRET),
    ]
    labels = [(n, 1, 0) for n in range(50)] + [(n, 1, 1) for n in range(100, 120)]
    data_dir = write_corpus(
        tmp_path,
        corpus_dir,
        documents=rows,
        labels=labels,
        benchmark=[(1, line("item", 20))],
    )
    docs_df = with_clashing_columns(queries.table(spark, data_dir, "documents"))
    redacted = TEXT_WITH_SECRET[:-41] + '[SECRET]"'
    expected, expected_dtypes = to_multiset(rows), docs_df.dtypes
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    changes = [
        (TOXIC_DOCS, []),
        (DUPLICATE_DOCS, []),
        (CONTAMINATED_DOCS, []),
        ([(400, TEXT_WITH_SECRET)], [(400, redacted)]),
    ]
    for (name, stage), (removed, added) in zip(cleaning_stages, changes, strict=True):
        docs_df, expected = materialize(
            stage(spark, docs_df, data_dir)
        ), expected - to_multiset(removed) + to_multiset(added)
        assert (
            docs_df.dtypes == expected_dtypes
            and to_multiset(docs_df.select("doc_id", "text")) == expected
        ), name
    assert to_multiset(docs_df.select("doc_id", "n_chars").dropna()) == to_multiset(
        [(400, len(redacted))]
    )

    ids_by_doc = {}
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    for row in sorted(
        pack_stage(spark, docs_df, data_dir).collect(), key=lambda row: row.piece
    ):
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in expected}


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_findings,
        queries.fluency_scores,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.benchmark_leaks,
        queries.document_languages,
        queries.archived_pages,
        queries.packed_sequences,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
