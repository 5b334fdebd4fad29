"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random

import pytest

from serialis.llm.prefix_trie import build_prefix_trie, with_ending_digests, with_turns
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, tokenize_words
from tests.support import to_multiset, make_df
from tests.watching import watching

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build_reference_trie(conversations):
    ids_by_prefix = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        ending_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(prefix)
        )
        yield (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[path]) - 1) * len(tokenize_words(path[-1][1]))
                for path in subtree
                if path
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )


def build_trie_nodes(turns_df, *args, **kwargs):
    return with_ending_digests(build_prefix_trie(turns_df, *args, **kwargs)).drop(
        "node"
    )


@pytest.mark.parametrize("block_steps", [4, 32])
def test_nodes_match_reference_trie(spark, block_steps):
    rng = random.Random(block_steps)
    conversations = {2**40: [], -7: []}
    rows = []
    messages = [
        ("user", "hi"),
        ("use", "rhi"),
        ("", ""),
        ("bot", "two\twords"),
        ("", EDGE_CASE_TEXTS[5]),
    ]
    for conv_id in rng.sample(range(-(10**5), 10**5), 70):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(40)]
        conversations[conv_id] = prefix + rng.choices(
            messages, k=rng.choice([0, 1, 2, 4, 16])
        )
        for position, (role, text) in enumerate(conversations[conv_id]):
            rows.append(
                (
                    conv_id,
                    position * 1500 - 9000 if position else None,
                    role or None,
                    text or None,
                )
            )
    rows.append((None, 0, "user", "lost"))
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows)))
    )
    conv_ids_df = make_df(
        spark, "conv_id bigint", [[conv_id] for conv_id in [*conversations, None]]
    )
    assert to_multiset(
        build_trie_nodes(turns_df, conv_ids_df, block_steps)
    ) == to_multiset(build_reference_trie(conversations))


def test_duplicate_rows_count_as_turns_and_ties_break_deterministically(spark):
    long_text = "word " * 200_000
    turns = [(0, "user", "a"), (0, "user", "a"), (0, "bot", "b"), (1, "bot", long_text)]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in turns[::-1]]
    rows += [(3, *turn) for turn in turns[:3]] + [(3, 1, "bot", long_text + "more")]
    nodes_df = build_trie_nodes(make_df(spark, TURN_SCHEMA, rows)).select(
        "depth", "n_convs", "saved_tokens"
    )
    saved_tokens = [200_006, 200_006, 200_004, 200_002]
    assert to_multiset(nodes_df) == to_multiset(
        [*zip(range(4), [3] * 4, saved_tokens), (4, 2, 200_000), (4, 1, 0)]
    )


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rng = random.Random(3)
    messages = [("user", "hi"), (None, None), ("bot", EDGE_CASE_TEXTS[5])]
    rows = [
        (conv_id, turn, *rng.choice(messages))
        for conv_id in range(60)
        for turn in [None, 1, 1, 2][: rng.randint(1, 4)]
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    trie = build_prefix_trie(turns_df)
    nodes = with_turns(trie, turns_df).collect()
    nodes_by_id = {node.node: node for node in nodes}
    nodes_by_position = {(node.conv_id, node.depth): node for node in nodes}

    reconstructed = []
    for node_id, conv_id in trie.endings.collect():
        node = nodes_by_id[node_id]
        while node.depth:
            reconstructed.append(
                (conv_id, [None, 1, 1, 2][node.depth - 1], node.role, node.text)
            )
            node = nodes_by_position[node.parent_conv_id, node.depth - 1]
    assert to_multiset(reconstructed) == to_multiset(
        (*key, role or "", text or "") for *key, role, text in rows
    )
    assert len(nodes) == len(nodes_by_id) < len(rows) / 2
    assert (nodes_by_position[0, 0].role, nodes_by_position[0, 0].text) == (None, None)


def test_long_conversation_and_many_duplicates_do_not_cause_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_conversation_df = spark.range(60_000).selectExpr(
        "-1 AS conv_id", "id AS turn", "'a' AS role", "'b' AS text"
    )
    turns_df = long_conversation_df.union(
        spark.range(60_000).selectExpr("id * 3", "0", "'a'", "'b'")
    )
    with watching(spark) as metrics:
        first, last = (
            build_trie_nodes(turns_df)
            .where("depth IN (1, 60000)")
            .orderBy("depth")
            .collect()
        )
    ending_digest = hashlib.sha256(
        ",".join(map(str, range(0, 180_000, 3))).encode()
    ).hexdigest()
    assert first == (-1, 1, -1, 60_001, 1, 1, 60_000, ending_digest) and last[3:7] == (
        1,
        0,
        1,
        0,
    )
    assert metrics.worst_imbalance(10_000) < 2.6


def test_empty_input_returns_no_nodes(spark):
    assert build_trie_nodes(make_df(spark, TURN_SCHEMA, [])).collect() == []
