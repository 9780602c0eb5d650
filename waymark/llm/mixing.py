"""Temperature mixing: resample a corpus so that no source dominates it.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the original shares and 0
makes them uniform. The exponent is found by bisection to reach a target entropy without exceeding the epoch limit for
any source. Each source's documents are hashed into blocks, every epoch reads the blocks in a new seeded permutation,
and the last epoch is truncated at the source's token budget.

Planning runs on a narrow projection and produces one row per source, so document text is only filtered and replicated
within its partition, and a source of any size is distributed across its blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import (
    map_values,
    pack_input_columns,
    text_bytes,
    unpack_input_columns,
)
from waymark.primitives.ordered import build_ordered_groups
from waymark.runtime import broadcast_if_small, materialize

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixtureTarget:
    """Target entropy and size of a data mixture.

    The target entropy over sources is ``entropy_bits`` if set. Otherwise ``evenness`` interpolates between the corpus
    entropy (0) and the entropy of uniform weights (1). The target is lowered if any source would exceed ``max_epochs``
    epochs. ``tokens`` is the mixture size, which defaults to the corpus size and is capped at ``max_epochs`` times the
    corpus size.
    """

    evenness: float = 0.8
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    tokens: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.evenness <= 1
            or self.max_epochs <= 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "evenness must be from 0 to 1, max_epochs positive and tokens not negative"
            )


def compute_source_budgets(
    source_sizes_df: DataFrame, target: MixtureTarget = MixtureTarget()
) -> DataFrame:
    """Return the rows with positive ``source_tokens``, adding ``exponent``, ``weight`` and a token ``budget``."""
    source_sizes_df = source_sizes_df.where(F.col("source_tokens") > 0)
    # Safe to collect for any number of sources: n total tokens allow fewer than sqrt(2n) distinct source sizes.
    histogram = (
        source_sizes_df.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    if not len(sizes):
        sizes, source_counts = np.ones(1), np.ones(1)
    corpus_tokens = float(sizes @ source_counts)
    total_budget = min(
        corpus_tokens if target.tokens is None else target.tokens,
        target.max_epochs * corpus_tokens,
    )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def compute_entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
            @ source_counts
        )

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1) + target.evenness * (
            compute_entropy(0) - compute_entropy(1)
        )
    exponent = max(
        _find_min_exponent(
            lambda candidate: compute_entropy(candidate) <= target_entropy
        ),
        _find_min_exponent(
            lambda candidate: (compute_weights(candidate) * total_budget / sizes).max()
            <= target.max_epochs
        ),
    )
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ source_counts)
    budget = F.least(
        F.round(weight * total_budget),
        F.col("source_tokens") * float(target.max_epochs),
    ).cast("long")
    return source_sizes_df.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    documents: DataFrame,
    target: MixtureTarget = MixtureTarget(),
    tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Resample rows of ``doc_id``, ``text`` and ``source``, returning one row each time a document is sampled.

    Adds ``n_tokens`` (from ``tokens``, defaulting to the word count), ``source_weight``, a zero-based ``epoch``,
    ``block_no`` and a ``position`` between 0 and 1. Ordering by position keeps blocks contiguous and interleaves the
    sources evenly.

    A source never exceeds its budget, and any shortfall is smaller than the next document. Rows with the same ID and
    text count as one document and are sampled together. A null source is treated like any other source. Zero-token
    documents are sampled with their block, and a source with no tokens has weight 0 and is excluded.
    """
    if tokens is None:
        tokens = map_values(
            text_bytes("text"), lambda: lambda text: len(text.split()), "long"
        )
    packed_df = pack_input_columns(
        documents,
        source=F.struct(F.col("source").alias("name")),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
        tokens=F.greatest(tokens, F.lit(0)).cast("long"),
    )
    doc_metadata_df = materialize(packed_df.drop("row"))
    source_sizes_df = materialize(
        doc_metadata_df.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    )
    plan_df = compute_source_budgets(source_sizes_df, target).withColumns(
        {
            "block_count": F.ceil(F.col("source_tokens") / block_tokens),
            "last_epoch": F.expr("(budget - 1) DIV source_tokens"),
            "last_budget": (F.col("budget") - 1) % F.col("source_tokens") + 1,
        }
    )
    plan_df = materialize(
        plan_df.join(
            _find_budget_cutoffs(doc_metadata_df, plan_df, seed), "source", "left"
        ).where(F.col("budget") > 0)
    )

    is_before_cutoff = F.isnull("stop") | (F.struct("rank", "draw") < F.col("stop"))
    epoch_progress = F.col("epoch") + _hash_to_unit_interval(F.col("rank"))
    total_epochs = F.col("last_epoch") + F.coalesce(
        _hash_to_unit_interval(F.col("stop.rank")), F.lit(1.0)
    )
    sampled_df = (
        packed_df.join(broadcast_if_small(plan_df), "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("rank", _block_rank("epoch", seed))
        .where((F.col("epoch") < F.col("last_epoch")) | is_before_cutoff)
    )
    return unpack_input_columns(
        sampled_df,
        n_tokens=F.col("tokens"),
        source_weight=F.col("weight"),
        epoch=F.col("epoch"),
        block_no=_block_index(),
        position=F.try_divide(epoch_progress, total_epochs),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] above which ``predicate`` is true. Return 1 if it is never true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _find_budget_cutoffs(
    doc_metadata_df: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Find the block ``rank`` and ``draw`` hash of the first over-budget document in each source's last epoch."""
    ranked_df = doc_metadata_df.join(broadcast_if_small(plan_df), "source").withColumn(
        "rank", _block_rank("last_epoch", seed)
    )
    cutoff_blocks_df = _find_first_over_budget(
        ranked_df.withColumn("allowance", F.col("last_budget")), ["rank"]
    )
    cutoff_block_docs_df = ranked_df.join(
        broadcast_if_small(materialize(cutoff_blocks_df)), ["source", "rank"]
    )
    return _find_first_over_budget(cutoff_block_docs_df, ["rank", "draw"]).select(
        "source", F.struct("rank", "draw").alias("stop")
    )


def _find_first_over_budget(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Find each source's first ``order_cols`` group whose running token total exceeds ``allowance``.

    The returned ``allowance`` is the budget remaining at the start of that group.
    """
    group_totals_df = materialize(
        df.groupBy("source", "allowance", *order_cols).agg(
            F.sum("tokens").alias("tokens")
        )
    )
    # Ordered groups require a scalar first key and the null-safe source is a struct, so prepend a constant.
    ordered_groups = build_ordered_groups(
        group_totals_df.withColumn("one", F.lit(1)), ["one", "source"], order_cols
    )
    remaining = F.col("allowance") - (F.col("spent") - F.col("tokens"))
    cutoff_df = ordered_groups.running_sum(spent=F.col("tokens")).rows.where(
        (remaining >= 0) & (remaining < F.col("tokens"))
    )
    return cutoff_df.select("source", *order_cols, remaining.alias("allowance"))


def _block_index() -> Column:
    return F.pmod("draw", "block_count")


def _block_rank(epoch_col: str, seed: int) -> Column:
    """Return the hash used as the sort key to permute a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch_col, _block_index())


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5
