"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the
natural distribution and 0 makes it uniform. The exponent is found by bisection, stopping at
the target entropy or where the smallest source would exceed the epoch limit.

A source's token quota is its weight times the budget. Its documents are hashed into blocks,
which are read in a different permutation each epoch until the quota is filled. The schedule
has one row per block read, so the texts themselves are never sorted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rollwatch.functions.windows import preceding_sum
from rollwatch.llm.documents import WORD_PATTERN, row_struct, text_or_empty
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.offsets import with_start_offset
from rollwatch.sources.workspace import materialize

_DEFAULT_FLATTENING = 0.75
_BISECTION_PASSES = 4
_STEPS_PER_PASS = 6
_BAND_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for source mixing. ``source`` is the column to group documents by.

    ``budget`` is the output size in tokens and defaults to the corpus size.
    ``target_entropy`` is in bits and defaults to three quarters of the way from the entropy of the
    natural distribution to that of a uniform one. ``max_epochs`` takes precedence over it.
    """

    source: str = "source"
    budget: int | None = None
    target_entropy: float | None = None
    max_epochs: float = 4.0
    block_tokens: int = 2**18
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents, returning one row per draw with the input row in the ``document`` struct.

    The other columns are ``n_tokens``, ``epoch`` (0-based), ``position`` (a sort key that
    interleaves sources evenly), the source's ``weight`` and ``quota``, and the ``exponent`` used.
    ``tokens`` is a document's token count (word count by default); null or negative counts as 0.

    Each quota is met to within half a document; rows with the same id and text are sampled as a
    single unit. Rows with a null source form one group, and a source with no tokens is never
    sampled. The result depends on the data and the seed, not on partitioning or row order.
    A null or blank text has no words but is sampled with its block, and long texts are never split.
    A document whose midpoint falls exactly on the quota is included. Empty input gives empty
    output, and other input columns may have any name.
    """
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    rows = documents.select(
        row_struct(),
        struct(config.source).alias("source"),
        xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("lot"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_stats = materialize(rows.drop("row"), "lots").frame
    quotas = materialize(_compute_quotas(doc_stats, config), "quotas")

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, quotas.frame, ["source"], byte_size=quotas.byte_size)
        return joined.withColumn("block", pmod("lot", "n_blocks"))

    schedule = _schedule_block_reads(assign_blocks(doc_stats), config.seed)
    is_sampled = col("lot") <= col("last_lot")
    sampled = lookup_join(
        assign_blocks(rows), schedule, ["source", "block"], condition=is_sampled
    )
    block_fraction = try_divide(col("lot") + 2.0**63, col("last_lot") + 2.0**63)
    position = (col("start") + zeroifnull(block_fraction) * col("room")) / col("quota")
    return sampled.withColumns({"document": col("row"), "position": position}).select(
        "document", "n_tokens", "epoch", "position", "weight", "quota", "exponent"
    )


def _compute_quotas(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    sizes = (
        doc_stats.groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
        .filter(col("size") > 0)
    )
    sizes = materialize(sizes, "source_sizes").frame
    n_sources, total = sizes.agg(count("*"), zeroifnull(F.sum("size"))).first()
    budget = total if config.budget is None else config.budget
    if total and budget > config.max_epochs * total:
        raise ValueError(
            f"{config.max_epochs} epochs of {total} tokens cannot fill {budget}"
        )
    exponent, norm = (
        _bisect_exponent(sizes, n_sources, budget, config) if total else (1.0, 1.0)
    )
    weight = F.pow("size", exponent) / norm
    return sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
            "n_blocks": ceil(col("size") / config.block_tokens),
        }
    )


def _bisect_exponent(
    sizes: DataFrame, n_sources: int, budget: int, config: MixtureConfig
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalising sum.

    Entropy and repetition both decrease as the exponent increases. Source sizes are not collected:
    each pass evaluates every exponent that the next few bisection steps could need.
    """
    low = 0.0
    high = 1.0
    target = config.target_entropy
    for _ in range(_BISECTION_PASSES):
        candidates = _evaluate_exponents(sizes, low, high)
        if target is None:
            natural_entropy = candidates[1.0].entropy
            target = natural_entropy + _DEFAULT_FLATTENING * (
                math.log2(n_sources) - natural_entropy
            )
        for _ in range(_STEPS_PER_PASS):
            midpoint = candidates[(low + high) / 2]
            exceeds_target = midpoint.entropy > target and not math.isclose(
                midpoint.entropy, target, rel_tol=0, abs_tol=1e-12
            )
            if exceeds_target or budget * midpoint.epochs_per_token > config.max_epochs:
                low = midpoint.exponent
            else:
                high = midpoint.exponent
    return high, candidates[high].norm


def _evaluate_exponents(sizes: DataFrame, low: float, high: float) -> dict:
    n_intervals = 2**_STEPS_PER_PASS
    steps = sizes.select(
        "size", explode(sequence(lit(0), lit(n_intervals))).alias("step")
    )
    grid = steps.withColumn(
        "exponent", low + col("step") * ((high - low) / n_intervals)
    )
    raw_weight = F.pow("size", "exponent")
    norm = F.sum(raw_weight)
    candidates = grid.groupBy("exponent").agg(
        norm.alias("norm"),
        (log2(norm) - F.sum(raw_weight * log2(raw_weight)) / norm).alias("entropy"),
        (F.max(raw_weight / col("size")) / norm).alias("epochs_per_token"),
    )
    return {row.exponent: row for row in candidates.collect()}


def _schedule_block_reads(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with its start offset and hash cutoff (``last_lot``)."""
    blocks = doc_stats.groupBy("source", "size", "quota", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epochs = sequence(lit(0), expr("quota div size").cast("int"))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    permuted = blocks.withColumn("epoch", explode(epochs)).withColumns(
        {"turn": sort_key, "band": shiftright(sort_key, 64 - _BAND_BITS)}
    )
    block_reads = (
        with_start_offset(
            permuted, "tokens", ["source", "epoch"], "band", ["turn", "block"]
        )
        .withColumn("start", col("epoch") * col("size") + col("start"))
        .filter((col("start") < col("quota")) | (col("epoch") < expr("quota div size")))
        .withColumn("room", least("tokens", col("quota") - col("start")))
    )
    read_cols = ["source", "block", "epoch", "start", "room"]
    is_full_read = (col("room") == col("tokens")).alias("is_whole")
    block_reads = materialize(
        block_reads.select(*read_cols, is_full_read), "readings"
    ).frame
    full_reads = block_reads.filter("is_whole").select(
        *read_cols, lit(2**63 - 1).alias("last_lot")
    )
    # Only the block where a source's quota runs out needs a document-level cutoff.
    nonempty_docs = doc_stats.filter(col("n_tokens") > 0)
    boundary_docs = lookup_join(
        nonempty_docs, block_reads.filter(~col("is_whole")), ["source", "block"]
    )
    boundary_docs = boundary_docs.groupBy(*read_cols, "lot").agg(
        F.sum("n_tokens").alias("tokens")
    )
    token_offset = preceding_sum("tokens", Window.partitionBy("source").orderBy("lot"))
    within_quota = boundary_docs.withColumn(
        "middle", token_offset + col("tokens") / 2
    ).filter("middle <= room")
    return full_reads.unionByName(
        within_quota.groupBy(*read_cols).agg(F.max("lot").alias("last_lot"))
    )
