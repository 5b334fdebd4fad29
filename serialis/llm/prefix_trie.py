"""Build a trie of shared conversation prefixes using van Emde Boas recursion.

Sequences are split at half the trie's height, and the prefix at each cut is identified by a hash.
The upper halves form a trie of half the height; the lower halves form a forest rooted at the cut
prefixes. Both are stored as rows of one DataFrame and bisected together until each segment is a
single turn. Each lower forest is then aggregated, and its totals are added to the nodes on the
upper path that leads to its root.

A trie of height h takes log h bisections, and each turn is involved in one cut per bisection. The
trie is never traversed level by level, and no row holds more than one block of a conversation's
turns.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import valid_text
from serialis.llm.turns import with_turn_positions
from serialis.operators.keyed import skew_join
from serialis.sources.workspace import materialize, release, releasing_steps

# Maximum number of steps per row. Bisecting within a block needs no shuffle.
BLOCK_STEPS = 32

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROOT = "X'00'"
_EMPTY_CUTS_EXPR = "CAST(array() AS array<binary>)"
_IDS_PER_ROW_BITS = 14


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has a ``depth``, the number of conversations passing through it (``n_convs``) and the
    smallest of their ids (``conv_id``). Together, ``conv_id`` and ``depth`` identify the node's
    turn. ``parent_conv_id`` is the parent's ``conv_id``. ``n_leaves`` and ``saved_tokens`` are
    subtree totals; the latter counts the words saved by processing each shared turn only once.
    """

    nodes: DataFrame
    endings: DataFrame


def _digest(*parts: Column | str) -> Column:
    """Return the hex SHA-256 of string and string array columns, truncated to 128 bits."""
    return F.left(F.sha2(F.concat_ws(":", *parts), 256), F.lit(32))


def _bisect_segments(segments: DataFrame, height: int) -> DataFrame:
    """Recursively bisect segments of up to ``height`` ``steps`` into single steps.

    ``above`` lists the cut prefixes whose lower forests contain the segment; the last is its root.
    ``below`` lists the cut prefixes whose upper paths contain the segment and past which its
    conversation continues. ``node`` is the hash of the prefix ending with the segment, provided the
    segment has the full height.
    """
    if height == 1:
        return segments
    half = height // 2
    prefix_hash = F.unhex(
        _digest(F.hex(F.element_at("above", -1)), F.slice("steps.symbol", 1, half))
    )
    with_cut = segments.withColumn("cut", F.when(F.size("steps") >= half, prefix_hash))
    is_lower_expr = f"explode(if(size(steps) > {half}, array(false, true), array(false))) AS is_lower"
    halves = with_cut.selectExpr("*", is_lower_expr).selectExpr(
        "conv_id",
        f"place + if(is_lower, {half}, 0) AS place",
        f"slice(steps, if(is_lower, {half + 1}, 1), {half}) AS steps",
        "if(is_lower, node, cut) AS node",
        "if(is_lower, above || array(cut), above) AS above",
        f"if(is_lower OR size(steps) <= {half}, below, below || array(cut)) AS below",
    )
    return _bisect_segments(halves, half)


def _bisect_sequences(steps: DataFrame, height: int, block_steps: int) -> DataFrame:
    """Apply ``_bisect_segments`` to sequences shorter than ``height``, given one ``step`` per row.

    Cuts above the block size are computed recursively on the shorter sequence of block digests.
    """
    sorted_steps = F.sort_array(F.collect_list(F.struct("place", "step")))[
        "step"
    ].alias("steps")
    blocks = steps.groupBy("conv_id", F.expr(f"place DIV {block_steps} AS block")).agg(
        sorted_steps
    )
    blocks = blocks.withColumnRenamed("block", "place")
    if height <= block_steps:
        initial_exprs = (
            "binary(NULL) AS node",
            f"array({_ROOT}) AS above",
            f"{_EMPTY_CUTS_EXPR} AS below",
        )
        segments = blocks.selectExpr("*", *initial_exprs)
    else:
        step = F.struct(_digest(F.lit("block"), "steps.symbol").alias("symbol"))
        block_segments = _bisect_sequences(
            blocks.withColumn("step", step), height // block_steps, block_steps
        )
        segments = blocks.join(block_segments.drop("step"), ["conv_id", "place"])
    segments = segments.withColumn("place", F.col("place") * block_steps)
    single_steps = _bisect_segments(segments, min(height, block_steps))
    return single_steps.withColumn("step", F.col("steps")[0]).drop("steps")


def _turn_digest(role: Column, text: Column) -> Column:
    return _digest(F.length(role), role, text)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, block_steps: int
) -> DataFrame:
    """Return one row for each node on each conversation's path, including the root."""
    role = valid_text("role")
    text = valid_text("text")
    hashed_turns = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        _turn_digest(role, text).alias("symbol"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).alias("words"),
    )
    hashed_turns = materialize(hashed_turns.dropna(subset="conv_id"))
    lengths = hashed_turns.select("conv_id", F.lit(1).alias("turns"))
    if conversations is not None:
        lengths = lengths.union(
            conversations.select(F.col("conv_id").cast("bigint"), F.lit(0))
        )
    lengths = materialize(
        lengths.dropna().groupBy("conv_id").agg(F.sum("turns").alias("length"))
    )
    (max_length,) = lengths.agg(F.max("length")).first()

    step = F.expr("struct(symbol, words, place + 1 = length AS is_last)")
    steps = with_turn_positions(hashed_turns, "symbol").withColumn("step", step)
    turn_rows = _bisect_sequences(
        steps, 1 << (max_length or 0).bit_length(), block_steps
    ).selectExpr(
        "conv_id",
        "place + 1 AS depth",
        "node",
        "above",
        "below",
        "step.words",
        "step.is_last",
    )
    root_rows = lengths.selectExpr(
        "conv_id", "0", _ROOT, _EMPTY_CUTS_EXPR, f"array({_ROOT})", "0", "length = 0"
    )
    paths = materialize(turn_rows.union(root_rows))
    release(hashed_turns, lengths)
    return paths


def _aggregate_descendants(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the child count and descendant totals for each internal ``node``.

    Exactly one cut separates a node from a given descendant, so each descendant is counted once.
    Each forest's totals are propagated through one representative conversation, regardless of how
    many share the path.
    """
    forests = (
        nodes.select("*", F.explode("above").alias("cut"))
        .groupBy("cut")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count_if(F.col("cut") == F.element_at("above", -1)).alias("children"),
            F.sum("own_leaves").alias("leaves"),
            F.sum("own_savings").alias("savings"),
        )
    )
    upper_paths = paths.select("node", "conv_id", F.explode("below").alias("cut"))
    return (
        skew_join(upper_paths, forests, ["cut", "conv_id"])
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("cut") == F.col("node"), F.col("children"))).alias(
                "children"
            ),
            F.sum("leaves").alias("leaves"),
            F.sum("savings").alias("savings"),
        )
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_steps: int = BLOCK_STEPS,
) -> PrefixTrie:
    """Build a prefix trie from conversation ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each distinct prefix of turns (role and full text) is a node; turns and prefixes are identified
    by SHA-256 truncated to 128 bits. ``conversations`` may list additional ``conv_id`` values that
    have no turns; these end at the root. A null role or text is treated as empty, and a null
    ``turn`` sorts first. Duplicate rows count as separate turns, and ties on ``turn`` are broken by
    digest. Rows with a null id are dropped, and empty input produces no nodes.
    """
    if block_steps < 2 or block_steps.bit_count() != 1:
        raise ValueError("a block must hold a power of two of steps, and at least two")
    with releasing_steps() as keep:
        paths = _build_paths(turns, conversations, block_steps)
        nodes = paths.groupBy("node", "depth", "above", "words").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").cast("bigint").alias("own_leaves"),
            ((F.count("*") - 1) * F.col("words")).alias("own_savings"),
        )
        nodes = materialize(nodes)
        with_totals = nodes.join(_aggregate_descendants(paths, nodes), "node", "left")
        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        children = with_totals.withColumn(
            "parent", F.try_element_at("above", F.lit(-1))
        )
        node_stats = skew_join(children, parents, ["parent"], "left").selectExpr(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "nvl(children, 0) AS n_children",
            "own_leaves + nvl(leaves, 0) AS n_leaves",
            "own_savings + nvl(savings, 0) AS saved_tokens",
        )
        endings = paths.where("is_last").select("node", "conv_id")
        return PrefixTrie(keep(materialize(node_stats)), keep(materialize(endings)))


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn.

    ``turns`` must be the data the trie was built from. The result stores each shared turn once and,
    together with ``endings``, is enough to reconstruct every conversation: a node's parent is the
    row with its ``parent_conv_id`` at ``depth`` minus one. Only the root has a null role and text.
    """
    content_cols = [valid_text(name).alias(name) for name in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", *content_cols)
    indexed_turns = with_turn_positions(
        turns, _turn_digest(F.col("role"), F.col("text"))
    )
    last_turns = indexed_turns.selectExpr(
        "conv_id", "place + 1 AS depth", "role", "text"
    )
    return trie.nodes.join(last_turns, ["conv_id", "depth"], "left")


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the conversation ids ending at each node.

    The ids are sorted ascending and comma-separated. Hashing is sequential, so the ids are first
    serialized in parallel, one bounded bucket per row. A single task then streams each node's rows
    through the hash without buffering them.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, buckets in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(buckets)[1].encode())
            for _, ids in buckets:
                digest.update(f",{ids}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_digests(batches)
        while chunk := list(islice(records, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    bucket = F.shiftright("conv_id", _IDS_PER_ROW_BITS).alias("run")
    buckets = trie.endings.groupBy("node", bucket).agg(ids.alias("ids"))
    sorted_buckets = (
        buckets.repartition("node").sortWithinPartitions("node", "run").drop("run")
    )
    digests = sorted_buckets.mapInArrow(
        hash_partition, "node binary, ends_sha256 string"
    )
    empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
    return trie.nodes.join(digests, "node", "left").fillna(empty_digest)
