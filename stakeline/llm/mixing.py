"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame functions.

Each source is treated as a stream: its documents in a seeded random order, repeated up to the
repeat limit and split into blocks with a fixed word count. The n-th block has priority
weight / (2n - 1). Blocks are selected by descending priority until the budget is exhausted, and are
assigned to shards in that order. Every shard therefore gets an integer quota of blocks from each
source, and every prefix of the shards is also apportioned by weight. Each source fills its quotas
with consecutive blocks from its stream.

All prefix sums are computed per stratum, so no source has to fit in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from stakeline.llm.frames import (
    materialize_range_partitions,
    sparing_disk,
    add_prefix_sums,
)
from stakeline.runtime.scratch import materialize_with_cleanup, materialize
from stakeline.runtime.skew import join_lookup

MAX_BLOCK_WORDS = 1 << 16
BLOCKS_PER_SHARD = 1024

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Block size is reduced until the average source gets this many blocks, to bound rounding error.
_BLOCKS_PER_SOURCE = 1000
_BLOCKS_PER_BATCH = 4096
_DOCUMENTS_PER_STRATUM = 20_000
_MIN_STRATA = 256


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. ``placed`` and ``blocks`` are its intermediate tables."""

    block_words: int
    placed: DataFrame
    blocks: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` and ``words`` allocated per ``shard`` and ``source``."""
        return _aggregate_shard_quotas(self.blocks)

    def documents(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target`` and words ``taken``."""
        extra_columns = ("size", "source_size", "target", "taken")
        return _unpack_carried_columns(
            self.placed, {name: col(name) for name in extra_columns}
        )

    def copies(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled document copy, numbered by ``copy``.

        Unless the mix was planned with ``whole_documents``, the document in which a source's last
        block ends is truncated at the block boundary. ``carry`` must include the ``text`` column.
        """
        return _unpack_carried_columns(
            self._copies(), {"text": _truncate_text_to_quota(), "copy": col("copy")}
        )

    def sharded_copies(self) -> DataFrame:
        """Return :meth:`copies` plus the ``shard`` of the block in which each copy starts."""
        start_offset = col("copy") * col("source_size") + col("offset")
        copies = self._copies().withColumn(
            "block", _try_integer_divide(start_offset, lit(self.block_words))
        )
        sharded = join_lookup(copies, self.blocks.drop("words"), ["source", "block"])
        extra_columns = {
            "text": _truncate_text_to_quota(),
            "copy": col("copy"),
            "shard": col("shard"),
        }
        return _unpack_carried_columns(sharded, extra_columns)

    def _copies(self) -> DataFrame:
        last_copy = _try_integer_divide(col("taken") - 1, col("size"))
        return self.placed.where(col("taken") > 0).withColumn(
            "copy", explode(sequence(lit(0).cast("long"), last_copy))
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    order = [asc_nulls_last("source")]
    sources = materialize_range_partitions(
        docs.select(col("source").cast("string")).distinct(), order
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return add_prefix_sums(sources, [], order, place=lit(1)).select(
        "source",
        weights[(col("place") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_repeats: int,
    carry: Sequence[str] = ("doc_id",),
    seed: int = 0,
    max_block_words: int = MAX_BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    whole_documents: bool = False,
) -> Mix:
    """Allocate ``budget_fraction`` times the corpus word count across sources by ``weights``.

    No source, and therefore no document, is sampled more than ``max_repeats`` times; any shortfall
    is redistributed to the other sources by weight. Only the ``carry`` columns are passed through.

    With ``whole_documents``, the copy in which a source's quota ends is either kept in full or
    dropped. Each source then deviates from its quota by less than that document's size, and the
    total deviates by at most half a document.

    A null source is treated as a regular source. Sources without a positive weight get no
    allocation. Null or empty texts have size zero and are never sampled. Duplicate rows count as
    separate documents. Priority ties go to the source that sorts first.
    """
    with sparing_disk(docs.sparkSession):
        sized = docs.select(
            struct(*carry).alias("row"),
            col("source").cast("string"),
            _count_words(col("text").cast("string")).alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        )
        sized = materialize(sized, "sized")
        sources = materialize_with_cleanup(
            lambda: _compute_source_targets(
                sized, weights, budget_fraction, max_repeats
            ),
            "targets",
        )
        budget, num_sources, max_source_docs = sources.agg(
            coalesce(F.sum("source_size"), lit(0)) * budget_fraction,
            greatest(count("*"), lit(1)),
            coalesce(F.max("documents"), lit(0)),
        ).first()
        block_words = min(
            max(int(budget / num_sources / _BLOCKS_PER_SOURCE), 1), max_block_words
        )
        blocks = materialize_with_cleanup(
            lambda: _allocate_blocks(sources, budget, block_words, blocks_per_shard),
            "blocks",
        )
    source_quotas = (
        _aggregate_shard_quotas(blocks)
        .groupBy("source")
        .agg(F.sum("words").alias("quota"))
    )
    streams = join_lookup(
        sources.select("source", "source_size", "target"),
        source_quotas,
        ["source"],
        "left",
    )
    if whole_documents:
        with sparing_disk(docs.sparkSession):
            streams = materialize_with_cleanup(
                partial(_round_quotas, sized, streams, max_source_docs), "streams"
            )
    return Mix(block_words, _select_documents(sized, streams, max_source_docs), blocks)


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, budget_fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target: its weight times a shared scale factor, capped at capacity.

    Sources saturate in order of capacity / weight. Assuming the wrong set of saturated sources can
    only underestimate the scale factor, so take the maximum over all prefixes of that order.
    """
    source_sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_lookup(source_sizes, source_weights, ["source"], "left").withColumns(
        {
            "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
            "capacity": col("source_size") * max_repeats,
        }
    )
    order = [
        try_divide("capacity", "weight").asc_nulls_last(),
        asc_nulls_last("source"),
    ]
    sources = materialize_range_partitions(materialize(sources, "sources"), order)
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = add_prefix_sums(
        sources, [], order, spent=col("capacity"), spent_weight=col("weight")
    )
    remaining_budget = lit(total_words) * budget_fraction - col("spent")
    remaining_weight = greatest(lit(total_weight) - col("spent_weight"), "weight")
    (scale,) = (
        prefix_sums.where(col("weight") > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()
    )
    return sources.drop("stratum").withColumn(
        "target", least(col("capacity").cast("double"), col("weight") * (scale or 0.0))
    )


def _allocate_blocks(
    sources: DataFrame, budget: float, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Select blocks by priority and assign them to shards. A stream's last block may be partial."""
    last_block = _try_integer_divide(col("capacity") - 1, lit(block_words))
    batch_starts = sequence(
        lit(0).cast("long"), last_block, lit(_BLOCKS_PER_BATCH).cast("long")
    )
    batch_blocks = sequence(
        "batch", least(col("batch") + _BLOCKS_PER_BATCH - 1, last_block)
    )
    word_count = least(lit(block_words), col("capacity") - col("block") * block_words)
    candidates = (
        sources.where((col("weight") > 0) & (col("capacity") > 0))
        .select("source", "weight", "capacity", explode(batch_starts).alias("batch"))
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "batch"
        )
        .withColumn("block", explode(batch_blocks))
        .select(
            "source",
            "block",
            word_count.alias("words"),
            (col("weight") / (2 * col("block") + 1)).alias("bid"),
        )
    )
    order = [desc("bid"), asc_nulls_last("source"), asc("block")]
    ranked = add_prefix_sums(
        materialize_range_partitions(candidates, order),
        [],
        order,
        seat=lit(1),
        spent=col("words"),
    )
    return ranked.where(col("spent") + col("words") / 2 <= budget).select(
        "source",
        "block",
        "words",
        _try_integer_divide(col("seat"), lit(blocks_per_shard)).alias("shard"),
    )


def _aggregate_shard_quotas(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("shard", "source").agg(
        count("*").alias("blocks"), F.sum("words").alias("words")
    )


def _select_documents(
    sized: DataFrame, streams: DataFrame, max_source_docs: int
) -> DataFrame:
    """Compute each document's stream offset and its word count within the selected blocks."""
    stratum_bits = math.ceil(
        math.log2(max(max_source_docs / _DOCUMENTS_PER_STRATUM, _MIN_STRATA))
    )
    with_offsets = add_prefix_sums(
        sized.withColumn("stratum", shiftright("draw", 64 - stratum_bits)),
        ["source"],
        ["draw", "size"],
        attach=streams,
        offset=col("size"),
    )
    full_epochs = _try_integer_divide(col("quota"), col("source_size"))
    remaining_words = col("quota") - full_epochs * col("source_size") - col("offset")
    sampled_words = full_epochs * col("size") + least(
        "size", greatest(remaining_words, lit(0))
    )
    return with_offsets.withColumn("taken", coalesce(sampled_words, lit(0)))


def _round_quotas(
    sized: DataFrame, streams: DataFrame, max_source_docs: int
) -> DataFrame:
    """Round quotas to document boundaries using the largest remainder method.

    Words from all partial copies are pooled and reallocated to the most complete copies first.
    """
    selected = _select_documents(sized.drop("row"), streams, max_source_docs)
    partial_copies = selected.select(
        "source", "size", try_mod("taken", "size").alias("part")
    )
    partial_copies = materialize(
        partial_copies.where(col("part") > 0), "partial-copies"
    )
    (pooled_words,) = partial_copies.agg(coalesce(F.sum("part"), lit(0))).first()
    order = [(col("part") / col("size")).desc(), asc_nulls_last("source")]
    ranked = add_prefix_sums(
        materialize_range_partitions(partial_copies, order),
        [],
        order,
        spent=col("size"),
    )
    rounded_size = when(
        col("spent") + col("size") / 2 <= pooled_words, col("size")
    ).otherwise(0)
    adjustments = ranked.select("source", (rounded_size - col("part")).alias("change"))
    quota = col("quota") + coalesce("change", lit(0))
    return (
        join_lookup(streams, adjustments, ["source"], "left")
        .withColumn("quota", quota)
        .drop("change")
    )


def _count_words(text: Column) -> Column:
    return regexp_count(
        coalesce(text, lit("")), lit(f"{_NON_WHITESPACE_PATTERN}+")
    ).cast("long")


def _truncate_text_to_quota() -> Column:
    remaining_words = col("taken") - col("copy") * col("size")
    segments = split(
        col("row.text"), f"(?<={_NON_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN})"
    )
    truncated = array_join(F.slice(segments, 1, remaining_words.cast("int")), "")
    return when(remaining_words < col("size"), truncated).otherwise(col("row.text"))


def _try_integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, or null if the divisor is zero."""
    return when(divisor != 0, call_function("div", dividend, divisor))


def _unpack_carried_columns(
    df: DataFrame, extra_columns: dict[str, Column]
) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named columns."""
    columns = [(name, col("row")[name]) for name in df.select("row.*").columns]
    columns_by_name = {
        name.lower(): column.alias(name)
        for name, column in (*columns, *extra_columns.items())
    }
    return df.select(*columns_by_name.values())
