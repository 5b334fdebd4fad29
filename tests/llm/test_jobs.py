"""Integration tests for the jobs and the pipeline, run on the sample corpus."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from serialis.llm import definitions, jobs
from serialis.llm.tables import read_corpus
from serialis.sources.tables import table_path
from serialis.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.support import to_multiset, values

CLASSIFIERS = [
    (jobs.toxicity_scores, "toxic", 3, 1, 0.7),
    (jobs.quality_scores, "quality", 5, 0, 0.3),
]


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_copy_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.archived_pages, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=["near copies", "archives"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.read_parquet(table_path(sample_dir, table)).create_view(table)
    result_df = job(spark, sample_dir)
    expected = conn.sql(statement)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("job, aspect, folds, fold, threshold", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, aspect, folds, fold, threshold
):
    labels_df = read_corpus(spark, sample_dir, "labels")
    true_labels = dict(labels_df.select("doc_id", aspect).collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % folds == fold
    ]
    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col(aspect)
    ).otherwise(F.col(aspect))
    labels_df.withColumn(aspect, flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    read_corpus(spark, sample_dir).write.parquet(table_path(tmp_path, "documents"))

    predictions = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert to_multiset(job(spark, tmp_path)) == to_multiset(predictions.values())
    assert len(predictions) == read_corpus(spark, sample_dir).count()
    assert [
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    ] == held_out_ids
    assert all(
        row.predicted == (threshold <= row.score <= 1) for row in predictions.values()
    )
    num_correct = sum(
        predictions[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids
    )
    assert num_correct > 0.95 * len(held_out_ids)


def test_remaining_jobs_cover_every_input_row(spark, sample_dir):
    doc_ids = values(read_corpus(spark, sample_dir), "doc_id")
    assert (
        values(jobs.packed_pieces(spark, sample_dir).where("start = 0"), "doc_id")
        == doc_ids
    )
    assert values(jobs.license_labels(spark, sample_dir), "doc_id") == doc_ids
    assert (
        values(
            jobs.piece_segmentations(spark, sample_dir).where("round_trips"), "doc_id"
        )
        == doc_ids
    )
    embeddings_df = read_corpus(spark, sample_dir, "embeddings")
    assert values(jobs.vector_groups(spark, sample_dir), "vec_id") == values(
        embeddings_df, "vec_id"
    )


def test_each_stage_filters_only_its_target_documents(spark, sample_dir):
    corpus_df = read_corpus(spark, sample_dir)
    labeled_df = corpus_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    toxic_ids, low_quality_ids, clean_ids = (
        set(values(labeled_df.where(condition), "doc_id"))
        for condition in ("toxic = 1", "quality = 0", "toxic = 0 AND quality = 1")
    )
    text = labeled_df.where("toxic = 0 AND quality = 1 AND n_chars > 3000").first().text
    edge_case_ids = [-2, -2, -1, None, *range(5000, 5000 + len(EDGE_CASE_TEXTS) - 1)]
    edge_case_df = make_documents_df(
        spark,
        [text, text, apply_random_edits(text, 1, 2), *EDGE_CASE_TEXTS],
        edge_case_ids,
        [None],
    )
    documents_df = with_conflicting_columns(corpus_df).unionByName(
        edge_case_df, allowMissingColumns=True
    )

    input_dtypes = documents_df.dtypes
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, sample_dir))
        ids_by_stage.append(
            {row.doc_id for row in documents_df.select("doc_id").collect()}
        )

    assert (
        len(toxic_ids & ids_by_stage[0]) <= 0.1 * len(toxic_ids)
        and clean_ids <= ids_by_stage[0]
    )
    assert not low_quality_ids & ids_by_stage[1] and clean_ids <= ids_by_stage[1]
    assert {-2, -1} <= ids_by_stage[1] and {-2, -1} & ids_by_stage[2] == {-2}
    assert (
        len(ids_by_stage[2]) > 0.85 * len(ids_by_stage[1])
        and ids_by_stage[3] == ids_by_stage[2]
    )
    assert documents_df.where("doc_id = -2 AND start = 0").count() == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, sample_dir, name, stage):
    labeled_df = read_corpus(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    clean_texts = values(
        labeled_df.where("toxic = 0 AND quality = 1 AND n_chars > 1000"), "text"
    )
    texts = [
        clean_texts[0],
        clean_texts[0],
        clean_texts[1],
        "\n".join(clean_texts[2:]),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [1, 1, None, *range(2, len(texts) - 1)]
    result_df = stage(
        spark, make_documents_df(spark, texts, doc_ids, [None]), sample_dir
    )

    output_ids = to_multiset(
        (result_df.where("start = 0") if name == "packing" else result_df).select(
            "doc_id"
        )
    )
    input_ids = to_multiset([doc_id] for doc_id in doc_ids)
    if name == "quality":
        assert to_multiset([[1], [1], [None]]) <= output_ids <= input_ids
    else:
        assert (
            input_ids - output_ids == to_multiset([[1]] * (name == "near_duplicates"))
            and output_ids <= input_ids
        )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        read_corpus(spark, sample_dir, table).limit(0).write.parquet(
            table_path(tmp_path, table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
