"""Test the corpus pipeline end to end, and all queries on empty tables."""

import pytest

import corpus_pipeline
from staylens.llm import queries
from staylens.llm.corpus import read_table
from staylens.workspace import stored
from tests.llm.support import (
    BLANK_TEXTS,
    write_corpus_tables,
    documents,
    replace_random_words,
    generate_prose,
    with_edge_case_ids,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    clean = [generate_prose(n, 80 + 5 * n) for n in range(30)]
    low_quality = [
        generate_prose(n, 100).upper().replace(" ", "!! ") for n in range(30, 40)
    ]
    benchmark_text = generate_prose("item", 20)
    injected = [
        clean[0],
        replace_random_words(clean[1], 0, 1),
        f"{generate_prose(41, 90)} {benchmark_text}",
    ]
    texts = [
        *clean,
        *low_quality,
        *injected,
        f"{generate_prose(42, 150)} password=madeupword {generate_prose(43, 50)}",
    ]
    labels = [(n, int(n < 30)) for n in range(0, 40, 2)]
    data_dir = write_corpus_tables(
        tmp_path,
        documents=with_edge_case_ids(texts),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    docs_df, input_ids, dropped_ids = (
        read_table(spark, data_dir, "documents"),
        set(range(44)),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        output_ids = [row.doc_id for row in docs_df.collect()]
        assert docs_df.dtypes == input_dtypes and len(output_ids) == len(
            set(output_ids) & input_ids
        )
        dropped_ids[name], input_ids = input_ids - set(output_ids), set(output_ids)
    assert list(dropped_ids.values()) == [set(range(30, 40)), {40, 41}, {42}, set()]
    redacted = docs_df.filter("doc_id = 43").first()
    assert (
        redacted.text == f"{generate_prose(42, 150)} [SECRET] {generate_prose(43, 50)}"
    )
    assert redacted.n_chars == len(redacted.text)
    packed_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "piece", "ids")
    pieces_df = queries.build_token_pieces(docs_df).select("doc_id", "piece", "ids")
    assert sorted(packed_df.collect()) == sorted(pieces_df.collect())


def test_restart_reruns_only_failed_stage(spark, tmp_path, monkeypatch, capsys):
    input_counts = []
    predicates = ["doc_id > 0", "raise_error('stopped') IS NULL", "doc_id > 1"]

    def fake_stage(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        return docs_df.filter(predicates.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fake_stage), ("second", fake_stage)]
    )
    data_dir = write_corpus_tables(tmp_path, documents=list(enumerate("abc")))
    argv = [data_dir, f"{tmp_path}/out", "--work-dir", f"{tmp_path}/work"]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert input_counts == [3, 2, 2]
    assert spark.read.parquet(f"{tmp_path}/out").select("text").collect() == [("c",)]
    assert capsys.readouterr().out.splitlines() == ["first: 2 rows", "second: 1 rows"]
    with pytest.raises(ValueError, match="holds the work on"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", f"{tmp_path}/work")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_blank_and_very_long_texts_pass_every_stage(spark, tmp_path, name, stage):
    docs_df = documents(spark, [*BLANK_TEXTS, *BLANK_TEXTS, generate_prose(0, 60_000)])
    result_df = stage(spark, docs_df, write_corpus_tables(tmp_path))
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == set(range(7))


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.personal_data_report,
        queries.license_report,
        queries.repeated_passages,
        queries.packed_sequences,
        queries.near_duplicates,
        queries.document_quality,
        queries.secret_report,
        queries.url_verdicts,
        queries.benchmark_overlap,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus_tables(tmp_path)).collect() == []
