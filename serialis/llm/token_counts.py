"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

Totals are additive, so applying a change never rescans previously counted documents: an insert adds
its counts, a delete subtracts them, and an update does both.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import apply_kernel, to_struct_array, valid_text
from serialis.llm.tokenizing import ENCODING_SLICE_BYTES, Encoder
from serialis.sources.tables import literal_column
from serialis.stores.store import Store

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "tokens", "text_bytes")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint, "
    "text_bytes bigint"
)


def count_tokens(documents: DataFrame, encoders: Mapping[str, Encoder]) -> DataFrame:
    """Count the ``tokens`` and ``text_bytes`` of each full document for each named ``tokenizer``.

    Reads ``text`` and passes through ``doc_id``, ``source`` and ``lang``, including nulls. A null
    or empty text has counts of 0, and duplicate rows are counted each time.
    """
    fields = {
        f"count_{index}": encoder for index, encoder in enumerate(encoders.values())
    }

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **{
                name: encoder.encode(texts).value_lengths()
                for name, encoder in fields.items()
            }
        )

    return_type = f"struct<{', '.join(f'{name} int' for name in fields)}>"
    counts = documents.select(
        "doc_id",
        "source",
        "lang",
        F.octet_length(valid_text("text")).cast("bigint").alias("text_bytes"),
        apply_kernel("text", count_batch, return_type, ENCODING_SLICE_BYTES).alias(
            "counts"
        ),
    )
    per_tokenizer = [
        F.struct(
            F.lit(name).alias("tokenizer"), F.expr(f"bigint(counts.{field}) AS tokens")
        )
        for name, field in zip(encoders, fields)
    ]
    return counts.select(
        "doc_id", "source", "lang", F.inline(F.array(*per_tokenizer)), "text_bytes"
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measure_cols = [
        (sign * F.coalesce(name, F.lit(0))).alias(name) for name in MEASURES[1:]
    ]
    return counts.select(*GROUP_KEYS, F.lit(sign).alias("documents"), *measure_cols)


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that insert ``count_tokens`` rows; null counts are treated as 0."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that delete ``count_tokens`` rows, which must match the inserted rows."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace counts, even if a document's source or language changes."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURES))


class _BatchAlreadyAppliedError(Exception):
    """Raised to abort the commit when the batch has already been applied."""


class TokenTotals(Store):
    """Stores running token totals and the ids of the batches applied to them."""

    TABLES = {"totals": _TOTALS_SCHEMA, "batches": "batch string"}

    def apply(self, batch_id: str, deltas: DataFrame) -> bool:
        """Idempotently apply a batch of ``insert_deltas``, ``delete_deltas`` and ``update_deltas``.

        Returns True if the batch was applied, or False if its id was already recorded. The totals
        and batch id are committed atomically, so batches can be retried after any failure, in any
        order. An empty batch only records its id. A batch that would leave a negative total, or
        tokens without documents, raises ValueError and changes nothing.
        """
        try:
            with self.commit() as commit:
                if (
                    not commit.read("batches")
                    .where(F.col("batch") == batch_id)
                    .isEmpty()
                ):
                    raise _BatchAlreadyAppliedError
                combined = commit.read("totals").unionByName(
                    deltas.select(*GROUP_KEYS, *MEASURES)
                )
                totals = commit.replace("totals", _aggregate_deltas(combined))
                if invalid_row := totals.where(
                    "documents < 1 OR tokens < 0 OR text_bytes < 0"
                ).first():
                    raise ValueError(
                        f"batch {batch_id!r} removes what was never added: {invalid_row}"
                    )
                commit.append(
                    "batches", literal_column(self.spark, "batch", [batch_id])
                )
        except _BatchAlreadyAppliedError:
            return False
        return True

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` per non-empty ``GROUP_KEYS`` group; null is a valid key value."""
        return self.read("totals")

    def rollups(self) -> DataFrame:
        """Roll up totals per tokenizer at each ``level``: source and lang, each alone, and all."""
        level = F.lit(["source and lang", "source", "lang", "all"])[F.grouping_id()]
        grouping_sets = [
            GROUP_KEYS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        grouped = self.totals().groupingSets(
            grouping_sets, "tokenizer", "source", "lang"
        )
        return grouped.agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in MEASURES)
        )
