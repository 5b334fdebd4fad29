import numpy as np
import pytest

from serialis.llm.boosting import fit_boosted_trees
from serialis.llm.quality import (
    QUALITY_THRESHOLD,
    document_statistics,
    quality_score,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def predict_forest_probability(forest, row):
    margin = forest.base
    for features, thresholds, leaves in zip(*forest[1:]):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_trees_learn_interaction_and_vectorized_scores_match_reference():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0)).astype(int)
    forest = fit_boosted_trees(
        rows[:2000], labels[:2000], trees=60, depth=4, learning_rate=0.3
    )
    scores = forest.probabilities(rows[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.95
    assert scores[:50] == pytest.approx(
        [predict_forest_probability(forest, row) for row in rows[2000:2050]]
    )


@pytest.mark.parametrize("seed", range(10))
def test_histogram_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 12, (300, 2)).astype(float)
    labels = (rows @ rng.normal(size=2) + rng.normal(0, 9, 300) > 0).astype(int)
    forest = fit_boosted_trees(rows, labels, trees=1, depth=1, learning_rate=1)
    prior = 1 / (1 + np.exp(-forest.base))

    def split_gain(right_mask):
        sides = labels[right_mask], labels[~right_mask]
        return sum(
            (side - prior).sum() ** 2 / (len(side) * prior * (1 - prior) + 1)
            for side in sides
        )

    best_gain = max(
        split_gain(column > value) for column in rows.T for value in range(11)
    )
    assert split_gain(
        rows[:, forest.features[0, 0]] > forest.thresholds[0, 0]
    ) == pytest.approx(best_gain)


def test_constant_features_predict_base_rate():
    forest = fit_boosted_trees(np.ones((400, 3)), np.arange(400) % 4 == 0, 30, 3, 0.3)
    assert forest.probabilities(np.zeros((1, 3))) == pytest.approx(0.25, abs=0.01)


def test_document_statistics_match_known_values(spark):
    documents_df = make_documents_df(spark, ["Go go 42.\n|\n|", None])
    stats, null_stats = (
        row[0] for row in documents_df.select(document_statistics("text")).collect()
    )
    assert set(null_stats) == {0}
    assert (stats.upper_case_share, stats.digit_share) == pytest.approx(
        (1 / 13, 2 / 13)
    )
    assert (stats.stutter_share, stats.letterless_word_share) == pytest.approx(
        (2 / 5, 3 / 5)
    )
    assert (stats.distinct_word_share, stats.top_word_share) == pytest.approx(
        (3 / 5, 2 / 5)
    )
    assert (stats.finished_line_share, stats.distinct_line_share) == pytest.approx(
        (1 / 3, 2 / 3)
    )


def test_model_trained_on_bounded_sample_classifies_held_out_documents(spark):
    # Synthetic data: three identity transforms and three that corrupt the text.
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text * 9,
    ]
    texts = [
        transforms[seed % 6](f"{generate_text(seed, 40 + seed)}. ")
        for seed in range(360)
    ]
    labels = [int(seed % 6 < 3) for seed in range(360)]
    documents_df = make_documents_df(spark, texts)
    model = train_quality_model(
        documents_df, make_labels_df(spark, labels[:300]), most_labelled=200
    )
    predictions = documents_df.select(
        quality_score("text", model) >= QUALITY_THRESHOLD
    ).collect()
    assert [row[0] for row in predictions[300:]] == labels[300:]


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000)] * 2
    documents_df = make_documents_df(spark, texts, [None, *range(len(texts) - 2), 0])
    model = train_quality_model(documents_df, make_labels_df(spark, [0, 1, None] * 6))
    scores = [
        row[0] for row in documents_df.select(quality_score("text", model)).collect()
    ]
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[:9] == scores[9:]


def test_score_is_one_half_without_labels(spark):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert make_documents_df(spark, ["text"]).select(
        quality_score("text", model)
    ).collect() == [(0.5,)]
    assert (
        make_documents_df(spark, []).select(quality_score("text", model)).collect()
        == []
    )
