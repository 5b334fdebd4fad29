"""Test prediction accuracy on held-out labels and check that they do not leak into training."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from serialis.operators.predictions import impute_quartiles, predict_areas, predict_fees
from serialis.plans import predictions
from serialis.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_listing_df,
    make_table_df,
    read_dicts,
    make_category_record,
    select,
)


def test_area_predictions_meet_accuracy_threshold(spark, sample_dir, sample_sql):
    labels = dict(
        select(
            sample_sql,
            "SELECT journal_ids, list(area_key) FROM journal_area_keys GROUP BY 1",
        )
    )
    journals = select(sample_sql, "SELECT journal_ids, row_id % 5 = 0 FROM journals")
    result = predictions.predict_journal_area(spark, sample_dir).collect()

    expected = [
        (ids, ids in labels)
        for ids, in_holdout in journals
        if in_holdout or ids not in labels
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected)
    assert (
        mean(row[2] in labels[row.journal_ids] for row in result if row.held_out) > 0.65
    )


def test_held_out_areas_are_excluded_from_training(spark):
    titles = {
        1: "Sleep Review",
        2: "Sleep Letters",
        3: "Soil Review",
        5: "Soil Notes",
        6: "Soil",
    }
    areas = {1: "Brain", 2: "Brain", 3: "Earth", 5: "Secret"}
    rows = [
        {"row_id": row_id, "issn": f"1000-000{row_id}", "title": title}
        for row_id, title in titles.items()
    ]
    rows.append({"row_id": 7, "issn": "1000-0007"})
    records = [
        make_category_record([f"1000-000{row_id}"], [("Any", None)], [area])
        for row_id, area in areas.items()
    ]
    result = predict_areas(
        make_listing_df(spark, *rows),
        make_table_df(spark, "category_records", *records),
    )
    assert to_multiset(result) == to_multiset(
        [
            ("1000-0005", True, "earth"),
            ("1000-0006", False, "earth"),
            ("1000-0007", False, "brain"),
        ]
    )


def test_apc_predictions_meet_auc_threshold_without_label_leakage(
    spark, sample_dir, sample_sql
):
    journals = select(
        sample_sql,
        """SELECT journal_ids, lower(raw.apc), row_id % 5 = 0
        FROM journals JOIN journal_rows raw USING (row_id)""",
    )
    labels = {ids: label for ids, label, _ in journals if label in ("yes", "no")}
    result = predictions.predict_unknown_apc(spark, sample_dir).collect()
    positive_scores, negative_scores = (
        [row.apc_probability for row in result if labels.get(row.journal_ids) == label]
        for label in ("yes", "no")
    )

    expected = [
        (ids, ids in labels)
        for ids, _, in_holdout in journals
        if in_holdout or ids not in labels
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected)
    assert all(0 <= row.apc_probability <= 1 for row in result)
    assert mean(pos > neg for pos in positive_scores for neg in negative_scores) > 0.78

    is_held_out = (F.col("row_id") % 5 == 0) & F.lower("apc").isin("yes", "no")
    rows_df = read_table(spark, sample_dir, "journal_rows").repartition(5)
    relabeled_df = rows_df.withColumn(
        "apc", F.when(is_held_out, "Yes").otherwise(F.col("apc"))
    )
    assert sorted(predict_fees(relabeled_df).collect()) == sorted(result)


def test_quartile_imputation_beats_chance_without_label_leakage(spark, sample_dir):
    labels = {
        (row["record_id"], position): entry["quartile"]
        for row in read_dicts(sample_dir, "category_records")
        for position, entry in enumerate(row["categories"] or ())
        if entry and entry["id"] is not None
    }
    valid_quartiles = ("Q1", "Q2", "Q3", "Q4")
    result = predictions.impute_missing_quartiles(spark, sample_dir).collect()

    assert to_multiset((*row[:2], row.held_out) for row in result) == to_multiset(
        (record_id, position, quartile is not None)
        for (record_id, position), quartile in labels.items()
        if quartile is None
        or (quartile in valid_quartiles and position == 0 and record_id % 5 == 0)
    )
    assert (
        mean(
            row.predicted_quartile == labels[row[:2]] for row in result if row.held_out
        )
        > 0.44
    )

    def relabel_held_out(entry, position):
        is_held_out = (
            (position == 0)
            & (F.col("record_id") % 5 == 0)
            & entry["quartile"].isin(*valid_quartiles)
        )
        return F.when(is_held_out, entry.withField("quartile", F.lit("Q1"))).otherwise(
            entry
        )

    records_df = read_table(spark, sample_dir, "category_records").repartition(5)
    relabeled_df = records_df.withColumn(
        "categories", F.transform("categories", relabel_held_out)
    )
    assert to_multiset(impute_quartiles(relabeled_df)) == to_multiset(result)


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_journal_area,
        predictions.predict_unknown_apc,
        predictions.impute_missing_quartiles,
    ],
)
def test_edge_case_rows_get_one_prediction_each(spark, awkward_dir, job):
    result = job(spark, awkward_dir).collect()
    assert result and all(None not in row for row in result)
    assert len({row[:-1] for row in result}) == len(result)


def test_predictions_use_defaults_without_training_data(spark):
    row = {"issn": "1000-0001"}
    records_df = make_table_df(
        spark, "category_records", make_category_record([], [("Sleep", None)])
    )
    assert (
        predict_areas(make_listing_df(spark, row), records_df).first().predicted_area
        is None
    )
    assert (
        predict_fees(make_table_df(spark, "journal_rows", row)).first().apc_probability
        == 0.5
    )
    assert impute_quartiles(records_df).first().predicted_quartile == "Q4"
