"""Tests for the standard corpus queries and the pipeline on the sample tables."""

from pathlib import Path

import pytest

import corpus_pipeline
from tallyline.llm import queries
from tallyline.llm.tables import BENCHMARK, DOCUMENTS
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.literals import literal_table
from tests.comparison import assert_same_table, connect_duckdb
from tests.llm.support import corpus_table, prose
from tests.support import rows


@pytest.fixture
def ask(spark, sample_data):
    """Return a helper that runs a query, then runs SQL over its ``result`` and the sample tables to fetch one row."""

    def fetch_first_row(query, sql):
        connection = connect_duckdb(sample_data)
        connection.register("result", query(spark, sample_data).toArrow())
        return connection.sql(sql).fetchall()[0]

    return fetch_first_row


def test_near_duplicates_match_reference_sql(spark, sample_data):
    sql = (
        Path(queries.__file__)
        .with_name("near_duplicate_groups.sql")
        .read_text(encoding="utf-8")
    )
    expected = connect_duckdb(sample_data).sql(sql).to_arrow_table()
    assert_same_table(queries.near_duplicates(spark, sample_data).toArrow(), expected)


@pytest.mark.parametrize(
    "query, agreement, least",
    [
        (queries.languages, "lang_pred = lang", 0.98),
        (queries.quality_scores, "predicted = quality", 0.95),
        (queries.toxicity_scores, "predicted = toxic", 0.9),
    ],
)
def test_held_out_accuracy(ask, query, agreement, least):
    joined = "result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    doc_count, accuracy = ask(
        query,
        f"SELECT count(*), avg(({agreement})::INT) FILTER (held_out) FROM {joined}",
    )
    assert doc_count == 1_000 and accuracy >= least


def test_flags_all_verbatim_leaks_with_few_false_positives(ask):
    leak_expr = "EXISTS (SELECT 1 FROM benchmark WHERE contains(lower(documents.text), lower(benchmark.text))) AS quotes"
    count_exprs = "count_if(quotes), count_if(quotes AND NOT contaminated), count_if(contaminated AND NOT quotes)"
    sql = f"SELECT {count_exprs} FROM result JOIN (SELECT doc_id, {leak_expr} FROM documents) USING (doc_id)"
    leak_count, false_negatives, false_positives = ask(queries.benchmark_leaks, sql)
    assert (
        leak_count > 10 and false_negatives == 0 and false_positives <= leak_count / 10
    )


def test_nearest_neighbours_meet_recall_target(ask):
    exact_sql = """SELECT one.vec_id AS query_id, other.vec_id FROM embeddings AS one, embeddings AS other
        WHERE one.vec_id % 100 = 0 AND one.vec_id != other.vec_id
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY list_distance(one.embedding, other.embedding)) <= 10
    """
    recall_sql = f"SELECT count(score) / count(*) FROM ({exact_sql}) LEFT JOIN result USING (query_id, vec_id)"
    assert ask(queries.nearest_embeddings, recall_sql)[0] >= 0.9


def test_standard_weights_use_code_point_order_with_nulls_last(spark):
    docs = corpus_table(
        spark,
        [(1, "", source) for source in (None, "🙂", "\uff21", "a", "B", "B")],
        "source string",
    )
    assert list(queries.get_standard_weights(docs).items()) == [
        ("B", 5),
        ("a", 2),
        ("\uff21", 1),
        ("🙂", 5),
        (None, 2),
    ]


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    leaked, duplicate = prose(1, 30), prose(2, 200)
    texts = [
        None,
        "",
        "123",
        duplicate,
        duplicate,
        f"{duplicate} more",
        f"{prose(3, 50)} {leaked}",
        prose(4, 40_000),
    ]
    records = [
        (doc_id, text, "xx", "small" if doc_id == 3 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = corpus_table(
        spark,
        [*records, records[3], (None, *records[3][1:])],
        "lang string, source string, n_chars bigint",
    )
    literal_table(spark, [(1, leaked)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path_in(str(tmp_path))
    )

    outputs = [docs]
    with ScratchSpace(spark) as scratch:
        for _, stage in corpus_pipeline.PIPELINE_STAGES:
            outputs.append(
                scratch.materialize(stage(spark, outputs[-1], str(tmp_path)))
            )
        ids = [
            [doc_id for (doc_id,) in rows(output, "doc_id")] for output in outputs[1:]
        ]
        token_spans = rows(outputs[-1], "start", "n_tokens")
    assert ids == [[None, 3, 3, 4, 5, 6, 7], [3, 6, 7], [3, 7], [3, 3, 7], [3, 3, 7]]
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert [start for start, _ in token_spans] == [
        0,
        token_spans[0][1],
        2 * token_spans[0][1],
    ]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [None, 3, 3, 4, 5, 6]),
        ("near_dedup", [1, 2, 3, 5, 6]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4, 5]),
        ("source_mix", [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]),
        ("token_files", [1, 2, 3, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, expected):
    leaked, duplicate = prose(1, 30), prose(2, 200)
    records = [
        (None, None, None, None, None),
        (None, prose(3, 50), "xx", "small", 1),
        (1, None, "xx", "small", 1),
        (2, "", "xx", "small", 0),
        *((doc_id, duplicate, "xx", "small", 1) for doc_id in (4, 3, 3)),
        (5, prose(4, 200), None, "small", None),
        (6, f"{prose(5, 100_000)} {leaked}", "xx", None, 1),
    ]
    docs = corpus_table(spark, records, "lang string, source string, n_chars bigint")
    literal_table(spark, [(1, leaked)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path_in(str(tmp_path))
    )
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    assert [
        doc_id for (doc_id,) in rows(stage(spark, docs, str(tmp_path)), "doc_id")
    ] == expected
    assert rows(stage(spark, docs.limit(0), str(tmp_path))) == []


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        literal_table(spark, [], table.schema).write.parquet(
            table.path_in(str(tmp_path))
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, rows(result)) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
