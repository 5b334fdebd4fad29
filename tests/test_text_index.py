import random

import pytest
from pyspark.sql import functions as F

from serialis import TextIndex, clean_rows
from serialis.operators import trigrams
from tests.support import (
    to_multiset,
    make_df,
    make_listing_df,
    make_numbered_rows,
    values,
)
from tests.watching import watching

ALPHABET = [*"abAB .%_\\\"'?\nÉé报😀"]


def test_search_matches_full_scan_regardless_of_upload_order(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)

    def random_text(length_limit):
        return "".join(rng.choices(ALPHABET, k=rng.randrange(length_limit)))

    rows = [
        {"row_id": i, "title": random_text(30), "publisher": random_text(4) or None}
        for i in range(300)
    ]
    rows += [{"row_id": 300, "title": random_text(5000), "publisher": "abab ab"}]
    phrases = {random_text(6) for _ in range(400)} | {
        row["title"][3:].upper() for row in rows[-40:]
    }
    phrases |= {"ababab", "absent"}

    monkeypatch.setattr("serialis.stores.store.FOLDERS_PER_TIER", 2)
    index = TextIndex(spark, tmp_path)
    assert index.search("a").collect() == []
    for upload in (rows[200:], rows[:50], rows[50:200]):
        assert index.add(make_listing_df(spark, *upload))
    assert not index.add(make_listing_df(spark, *reversed(rows[:50])))

    phrases_df = make_df(
        spark, "phrase string", [[phrase] for phrase in [None, *phrases, *phrases]]
    )
    assert to_multiset(
        TextIndex(spark, tmp_path).search_all(phrases_df).drop("journal_ids")
    ) == to_multiset(
        (phrase, field, row["row_id"])
        for phrase in phrases
        for row in rows
        for field in ("title", "publisher")
        if phrase.lower() in (row[field] or "").lower()
    )


def test_incremental_add_and_selective_search_avoid_full_scan(spark, tmp_path):
    rows_df = clean_rows(make_numbered_rows(spark, 100_000))
    rows_df = rows_df.withColumn(
        "title", F.concat(F.lit("Journal of "), F.left(F.md5("title"), F.lit(12)))
    )
    index = TextIndex(spark, tmp_path)
    index.add(rows_df)
    with watching(spark) as metrics:
        index.add(make_listing_df(spark, {"row_id": -1, "title": "Journal of Quokkas"}))
    assert metrics.rows_read(tmp_path) < 200

    title = rows_df.where("row_id = 777").first().title
    stored_row_count = sum(index.read(table).count() for table in index.TABLES)
    for phrase, row_id in [(title.upper(), 777), ("kk", -1)]:
        with watching(spark) as metrics:
            assert values(index.search(phrase, "title"), "row_id") == [row_id]
        assert metrics.rows_read(tmp_path) < stored_row_count / 20


def test_search_rejects_unindexed_field(spark, tmp_path):
    with pytest.raises(ValueError, match="license"):
        TextIndex(spark, tmp_path).search("cc", "license")


def test_long_phrases_with_common_trigrams_yield_few_candidates(spark, tmp_path):
    rng = random.Random(7)
    titles = ["".join(rng.choices("ab报😀", k=40)) for _ in range(2000)]
    phrases = {title[i % 9 :][: 16 + i % 17] for i, title in enumerate(titles[:500])}
    phrases |= {titles[0][5:20], titles[1] + "a"}
    index = TextIndex(spark, tmp_path)
    index.add(make_listing_df(spark, *({"title": title} for title in titles)))

    phrases_df = make_df(spark, "phrase string", [[phrase] for phrase in phrases])
    with watching(spark) as metrics:
        hits = to_multiset(index.search_all(phrases_df).select("phrase", "row_id"))
    assert hits == to_multiset(
        (phrase, row_id)
        for phrase in phrases
        for row_id, title in enumerate(titles, 1)
        if phrase in title
    )
    assert max(
        map(metrics.rows_out, metrics.steps("Generate") + metrics.steps("Join"))
    ) < 20 * len(phrases)


def test_ngram_generation_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    rows_df = clean_rows(make_numbered_rows(spark, 100_000)).withColumn(
        "title", F.md5("title")
    )
    index = TextIndex(spark, tmp_path)
    with watching(spark) as metrics:
        index.add(rows_df)
    ngram_node = max(metrics.steps("Generate"), key=metrics.rows_out)
    assert metrics.most_rows_in_a_task(ngram_node) < metrics.rows_out(ngram_node) / 2
    assert (
        index.search("abc", "title").count()
        == rows_df.where("title LIKE '%abc%'").count()
    )


def test_short_phrase_posting_lists_are_merged_without_exploding(spark):
    texts_df = spark.range(10_000).selectExpr(
        "id AS text_id", "concat('tit ', id) AS text"
    )
    postings_df = trigrams.build_posting_lists(
        texts_df.where("text_id != 5")
    ).localCheckpoint()
    terms_df = trigrams.extract_query_terms(
        make_df(spark, "needle string", [[""], ["t"], ["t"], ["z"], [None]])
    )
    selected_df = trigrams.select_posting_lists(
        terms_df, trigrams.build_ngram_dictionary(postings_df)
    )
    with watching(spark) as metrics:
        candidates = to_multiset(trigrams.candidates(selected_df, postings_df))
    assert candidates == to_multiset(
        (needle, i) for needle in ("", "t") for i in range(10_000) if i != 5
    )
    assert max(map(metrics.rows_out, metrics.steps("Aggregate"))) < 10_000
