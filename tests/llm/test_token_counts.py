import random

import pytest
from tokenizers import Tokenizer

from serialis.llm.token_counts import (
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from serialis.llm.tokenizing import Encoder, resolve_tokenizer_path
from serialis.sources.folders import Folder
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, make_df

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer string, tokens bigint, text_bytes bigint"
)
TOKENIZER_FILES = {"v1.0": "byte_bpe_50k.json", "v2": "word_bpe_49k.json"}


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, TOKEN_COUNT_SCHEMA, rows)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 50_000)]],
    ids=len,
)
def test_counts_match_tokenizers_library(spark, texts):
    encoders = {
        version: Encoder(resolve_tokenizer_path(filename))
        for version, filename in TOKENIZER_FILES.items()
    }
    counts_df = count_tokens(
        make_documents_df(spark, texts, [None] * len(texts), [None]), encoders
    )
    expected = []
    for version, filename in TOKENIZER_FILES.items():
        tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(filename)))
        for text in (text or "" for text in texts):
            num_tokens = len(tokenizer.encode(text, add_special_tokens=False))
            expected.append((None, None, "en", version, num_tokens, len(text.encode())))
    assert to_multiset(counts_df) == to_multiset(expected)


def test_totals_reflect_inserts_deletes_and_updates(spark, counts, tmp_path):
    en_row = ("web", "en", "v1", 10, 40)
    de_row = ("web", "de", "v1", 5, 20)
    null_key_row = (None, None, "v1", None, 3)
    updated_row = ("books", "en", "v1", 12, 40)
    store = TokenTotals(spark, tmp_path)
    store.apply("first", insert_deltas(counts(en_row, en_row, de_row, null_key_row)))
    store.apply(
        "second",
        delete_deltas(counts(de_row)).union(
            update_deltas(counts(en_row), counts(updated_row))
        ),
    )
    store.apply("empty", insert_deltas(counts()))

    assert to_multiset(store.totals().drop("tokenizer")) == to_multiset(
        [("web", "en", 1, 10, 40), ("books", "en", 1, 12, 40), (None, None, 1, 0, 3)]
    )
    rollups_df = (
        store.rollups()
        .where("level IN ('lang', 'all')")
        .select("level", "lang", "tokens")
    )
    assert to_multiset(rollups_df) == to_multiset(
        [("lang", "en", 22), ("lang", None, 0), ("all", None, 22)]
    )


def test_random_batches_with_retries_match_full_recount(spark, counts, tmp_path):
    rng, store, corpus, batches = random.Random(4), TokenTotals(spark, tmp_path), [], []

    def generate_rows(num_rows):
        column_values = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            range(99),
            range(99),
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(num_rows)]

    for batch_id in range(4):
        rng.shuffle(corpus)
        deleted = corpus[:9]
        before_update = corpus[9:15]
        inserted = generate_rows(20)
        after_update = generate_rows(len(before_update))
        corpus = corpus[15:] + after_update + inserted
        updates_df = update_deltas(counts(*before_update), counts(*after_update))
        batches.append(
            (
                str(batch_id),
                insert_deltas(counts(*inserted))
                .union(delete_deltas(counts(*deleted)))
                .union(updates_df),
            )
        )
        assert store.apply(*batches[-1]) and not store.apply(*rng.choice(batches))

    groups = {
        row[:3]: [other[3:] for other in corpus if other[:3] == row[:3]]
        for row in corpus
    }
    expected = [
        (*key, len(rows), *map(sum, zip(*rows))) for key, rows in groups.items()
    ]
    assert to_multiset(store.totals()) == to_multiset(expected)


def test_batch_is_applied_exactly_once_across_failures_and_retries(
    spark, counts, tmp_path, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("storage went away")

    deltas_df = insert_deltas(counts(("web", "en", "v1", 10, 40)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", raise_storage_error)
        TokenTotals(spark, tmp_path).apply("a", deltas_df)
    applied = [
        TokenTotals(spark, tmp_path).apply(batch_id, deltas_df) for batch_id in "aba"
    ]
    assert applied == [True, True, False]
    assert TokenTotals(spark, tmp_path).totals().first().tokens == 20


def test_deleting_nonexistent_rows_raises_and_leaves_totals_unchanged(
    spark, counts, tmp_path
):
    store = TokenTotals(spark, tmp_path)
    with pytest.raises(ValueError, match="never added"):
        store.apply("wrong", delete_deltas(counts(("web", "en", "v1", 10, 40))))
    assert store.version() == 0 and store.totals().collect() == []
