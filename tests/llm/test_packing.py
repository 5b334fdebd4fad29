import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from serialis.llm.packing import assemble_sequences, pack_documents
from serialis.llm.round_robin import UNITS_PER_TOKEN, schedule_round_robin
from serialis.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, make_df

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path(TOKENIZER_FILE))


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_random_texts():
    rng = random.Random(4)
    fragments = [
        *" \n\t\r.,!'$aZéÉßΣİЖ1²\u0301\xa0\x85\u2003\u3000\x1c漢😀",
        "  ",
        "'s",
        "'LL",
        "word",
    ]
    fragments += ["<|endoftext|>", " ", "\n\n", "à"]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_distinct_words_matches_reference_tokenizer(name):
    path = resolve_tokenizer_path(name)
    texts = [*generate_random_texts(), *EDGE_CASE_TEXTS[1:]]
    assert Encoder(path).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_falls_back_to_full_text_when_words_cannot_be_encoded_independently(tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    path = tmp_path / "t"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(path))
    texts = generate_random_texts()[:200]
    assert Encoder(path).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(path, texts)


def simulate_deficit_round_robin(lengths, shares, deficits, is_deferred, window):
    """Simulate deficit round-robin with explicit counters and return each output token's queue."""
    remaining = list(lengths)
    deficits = list(deficits)
    stream = []
    while nonempty_queues := [
        queue for queue, num_tokens in enumerate(remaining) if num_tokens
    ]:
        for queue in [
            queue for queue in nonempty_queues if not is_deferred[queue]
        ] or nonempty_queues:
            deficits[queue] += math.ceil(shares[queue] * window * UNITS_PER_TOKEN)
            while remaining[queue] and deficits[queue] >= UNITS_PER_TOKEN:
                deficits[queue] -= UNITS_PER_TOKEN
                remaining[queue] -= 1
                stream.append(queue)
    return stream


@pytest.mark.parametrize("window", [16, 50, 333])
def test_sort_based_schedule_matches_round_robin_simulation(spark, window):
    rng = random.Random(window)
    lengths = [rng.randrange(1, 400) for _ in range(100)]
    shares = [rng.uniform(1 / window, 0.3) for _ in lengths]
    is_deferred = [rng.random() < 0.25 for _ in lengths]
    deficits = [rng.randrange(UNITS_PER_TOKEN) for _ in lengths]
    runs = [
        (queue, queue, start, min(37, length - start), length, *queue_params)
        for queue, (length, *queue_params) in enumerate(
            zip(lengths, shares, deficits, is_deferred)
        )
        for start in range(0, length, 37)
    ]
    run_schema = ", ".join(
        f"{name} long" for name in "row_no queue first tokens queue_tokens".split()
    )
    queue_params_schema = "share double, head_start long, waits boolean"
    schedule_df = schedule_round_robin(
        make_df(spark, f"{run_schema}, {queue_params_schema}", runs), window, 1
    )
    stream = [None] * sum(lengths)
    for queue, position, length in schedule_df.collect():
        stream[position : position + length] = [queue] * length
    assert stream == simulate_deficit_round_robin(
        lengths, shares, deficits, is_deferred, window
    )


@pytest.mark.parametrize("sources, slack", [(40, 10), (500, 16 + 4096 / 500)])
def test_many_sources_stay_close_to_target_proportions(spark, encoder, sources, slack):
    source_names = [f"site{i // 4}" for i in range(4 * sources)]
    documents_df = make_documents_df(
        spark, ["the " * 199] * len(source_names), sources=source_names
    )
    pieces = pack_documents(documents_df, encoder, EOS_TOKEN_ID).drop("ids").collect()
    token_counts = np.zeros((800 * sources // 4096 + 1, sources))
    for piece in pieces:
        token_counts[piece.sequence_id, int(piece.source[4:])] += piece.length
    cumulative_counts = token_counts[:-1].cumsum(axis=0)
    assert (
        np.abs(cumulative_counts - cumulative_counts.mean(axis=1, keepdims=True)).max()
        <= slack
    )
    assert np.median([piece.length for piece in pieces]) >= 16


def test_packs_every_token_exactly_once_without_gaps(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
        "Re",
        "Re",
    ]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    documents_df = make_documents_df(
        spark, texts, doc_ids, ["a", "a", None, "b", "c", "d", "e"]
    )
    packed_df = pack_documents(
        documents_df, encoder, EOS_TOKEN_ID, window=256, proportions={"b": 0, "c": 0.5}
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    expected = [
        tokens + [EOS_TOKEN_ID]
        for tokens in encode_with_reference_tokenizer(
            resolve_tokenizer_path(TOKENIZER_FILE), texts
        )
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    ) == Counter(
        (doc_id, len(tokens), *indexed_token)
        for doc_id, tokens in zip(doc_ids, expected)
        for indexed_token in enumerate(tokens)
    )
    end_offsets = np.cumsum([piece.length for piece in pieces])
    assert [
        256 * row.sequence_id + row.offset + row.length for row in pieces
    ] == end_offsets.tolist()
    assert max(piece.offset + piece.length for piece in pieces) == 256


def test_each_window_matches_source_proportions_regardless_of_partitioning(
    spark, encoder
):
    documents_df = make_documents_df(
        spark, [generate_text(seed, 80) for seed in range(300)], sources="abc"
    )
    options = {"window": 500, "proportions": {"a": 0.601, "b": 0.1}}
    pieces_df = pack_documents(
        documents_df.repartition(7), encoder, EOS_TOKEN_ID, **options
    )
    assert to_multiset(pieces_df) == to_multiset(
        pack_documents(documents_df.coalesce(1), encoder, EOS_TOKEN_ID, **options)
    )

    first_sequences_df = pieces_df.where("sequence_id < 50")
    target_tokens = {"a": 300.5, "b": 50, "c": 149.5}
    for _, source, num_tokens in (
        first_sequences_df.groupBy("sequence_id", "source").sum("length").collect()
    ):
        assert abs(num_tokens - target_tokens[source]) <= 2
    for source, num_tokens in (
        first_sequences_df.groupBy("source").sum("length").collect()
    ):
        assert abs(num_tokens - 50 * target_tokens[source]) <= 2


@pytest.mark.parametrize("words, padding", [(11, 0), (12, 3)])
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, encoder, words, padding
):
    ((token_id,),) = encode_with_reference_tokenizer(
        resolve_tokenizer_path(TOKENIZER_FILE), ["the"]
    )
    pieces_df = pack_documents(
        make_documents_df(spark, ["the " * words]), encoder, EOS_TOKEN_ID, window=8
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert stream.tolist() == [token_id] * words + [EOS_TOKEN_ID] + [7] * padding


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        pack_documents(make_documents_df(spark, []), encoder, EOS_TOKEN_ID).collect()
        == []
    )
