"""Tests for the reports on the sample corpus and the pipeline on synthetic documents. The toxic words are made up."""

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sluiceway.llm import queries, sql
from sluiceway.llm.__main__ import main
from sluiceway.llm.tasks import store
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    replace_random_words,
    make_edge_case_docs,
    generate_words,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


@pytest.mark.parametrize("name", ["substring_dedup", "near_dedup", "warc_round_trip"])
def test_reports_match_reference_sql(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_cli_writes_report(spark, tmp_path):
    main(["document_fingerprints", sample_dir("sf0.001"), f"{tmp_path}/out"])
    docs_df = queries.read_corpus_table(spark, sample_dir("sf0.001"), "documents")
    report_df = spark.read.parquet(f"{tmp_path}/out").join(docs_df, "doc_id")
    assert (
        report_df.select("text", "fingerprint").distinct().count()
        == docs_df.select("text").distinct().count()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[0] < 0.02 and flag_rate_by_label[1] > 0.6


def test_each_stage_handles_synthetic_cases_and_edge_case_rows(spark, tmp_path):
    rng = Random(1)
    words_by_id = {
        doc_id: generate_words(rng, 150) + ["grobnik"] * 3 * (doc_id % 5 == 0)
        for doc_id in range(200)
    }
    words_by_id |= {
        201: words_by_id[1],
        202: replace_random_words(rng, words_by_id[2], 1),
        203: ["own"] * 5 + words_by_id[3][:60],
        204: words_by_id[4][:40],
    }
    docs = [
        (doc_id, " ".join(words), "en", f"source{doc_id % 3}", 1)
        for doc_id, words in words_by_id.items()
    ]
    docs += [(*doc, None, None, None) for doc in make_edge_case_docs(2000)]
    data_dir = write_corpus(
        tmp_path,
        documents=docs,
        labels=[(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)],
    )

    outputs = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            store(
                stage(
                    spark,
                    outputs[-1].withColumns(
                        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
                    ),
                    data_dir,
                )
            )
        )
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, non_toxic, near_deduped, substring_deduped, mixed, pieces = [
        output.collect() for output in outputs
    ]

    def get_sorted_ids(rows):
        return sorted(-99 if row.doc_id is None else row.doc_id for row in rows)

    assert get_sorted_ids(non_toxic) == [
        doc_id for doc_id in get_sorted_ids(raw) if doc_id not in range(0, 200, 5)
    ]
    assert get_sorted_ids(near_deduped) == [
        -99,
        -99,
        *sorted(set(get_sorted_ids(non_toxic)) - {201, 202}),
    ]
    assert set(get_sorted_ids(near_deduped)) - set(
        get_sorted_ids(substring_deduped)
    ) == {204}
    assert {
        row[:2] + row[4:]
        for row in set(substring_deduped) - set(near_deduped)
        if row.source
    } == {(203, "own own own own own", 19)}
    assert set(mixed) <= set(substring_deduped) and len(set(mixed)) < min(
        len(mixed), len(substring_deduped)
    )
    assert get_sorted_ids(
        [piece for piece in pieces if piece.piece == 0]
    ) == get_sorted_ids(mixed)


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
