"""Mix document sources to target weights.

The share of a source among all tokens is raised to an exponent between 0
(all sources weigh the same) and 1 (as found) and normalised to a weight.  The
exponent is found by bisection: either the weights reach a wanted entropy, or
no document is repeated more often than a limit.  A token budget then says how
many passes each source makes through its documents.  A source is dealt into
fixed blocks, every pass takes them in another order, and the last pass stops
after the block that fills the budget.

Everything is native Spark: two scans of the documents, which never shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.operators.materialize import materialize

# Blocks per source: a realised weight is off by at most one block, or one document where those are larger.
BLOCKS = 4096
# Halvings of the exponent's interval; several are tried in one job.
HALVINGS = 30
HALVINGS_PER_JOB = 5
# A table of sources below this many rows is broadcast, a larger one is joined by shuffle.
BROADCAST_SOURCES = 100_000
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def measure_exponents(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """Entropy (nats) of the weights and repeats of the most repeated source, for each exponent.

    ``shares`` has one ``share`` above 0 per source.  Repeats are counted when
    the least repeated source is seen once.
    """
    power = F.pow("share", F.col("exponent"))
    rows = (shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(power).alias("total"), F.sum(power * F.log("share")).alias("weighted"),
                 F.min(power / F.col("share")).alias("least"), F.max(power / F.col("share")).alias("most"))
            .collect())
    return {r.exponent: (math.log(r.total) - r.exponent * r.weighted / r.total, r.most / r.least) for r in rows}


def bisect_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """Smallest exponent at which the entropy is at most ``entropy`` or the repeats at most ``max_repeats``.

    Both fall as the exponent grows.  An entropy below that of the shares as
    found gives 1, one above that of equal weights gives 0.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either an entropy or a limit of repeats")
    met = (lambda m: m[0] <= entropy) if entropy is not None else (lambda m: m[1] <= max_repeats)
    low, high = 0.0, 1.0
    ends = measure_exponents(shares, [low, high])
    if not ends or met(ends[low]):
        return low
    for _ in range(HALVINGS // HALVINGS_PER_JOB):
        steps = 2 ** HALVINGS_PER_JOB
        grid = [low + (high - low) * i / steps for i in range(steps + 1)]
        measured = measure_exponents(shares, grid[1:-1])
        left, right = 0, steps
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (left, middle) if met(measured[grid[middle]]) else (middle, right)
        low, high = grid[left], grid[right]
    return high


def block_place(source: Column, block: Column, turn: Column, seed: int) -> Column:
    """Place of a block in the order of one pass: an odd multiplier permutes a power of two."""
    mixed = F.xxhash64(source, turn, F.lit(seed))
    factor, shift = F.pmod(mixed, F.lit(BLOCKS // 2)) * 2 + 1, F.pmod(F.shiftright(mixed, 24), F.lit(BLOCKS))
    return F.pmod(block * factor + shift, F.lit(BLOCKS))


def plan_mix(docs: DataFrame, tokens: Column, entropy: float | None, max_repeats: float | None,
             token_budget: int | None, seed: int) -> DataFrame:
    """One row per source: its ``weight``, ``passes`` (whole ones) and ``last_place`` (blocks of one more pass)."""
    blocks = materialize(docs.groupBy("source", _block_of().alias("block")).agg(F.sum(tokens).alias("tokens")))
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    sources = materialize(sources.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1)))))
    weighted = sources.where("share > 0")
    exponent = bisect_exponent(weighted, entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    sums = weighted.agg(F.sum(power).alias("total"), F.min(power / F.col("share")).alias("least")).first()
    weight = F.when(F.col("share") > 0, power / F.lit(sums.total)).otherwise(F.lit(0.0))
    budget = token_budget if token_budget is not None else total * (sums.total or 0) / (sums.least or 1)
    # Sources without tokens cost nothing and are passed once.
    passes = F.when(F.col("share") > 0, weight * F.lit(float(budget)) / F.col("tokens")).otherwise(F.lit(1.0))
    sources = sources.select("source", "tokens", weight.alias("weight"), passes.alias("exact"))
    # A pass that rounding leaves a hair short is whole.
    sources = sources.withColumn("passes", F.floor(F.col("exact") + 1e-9))
    places = (blocks.withColumnRenamed("tokens", "block_tokens").alias("b")
              .join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
              .select("s.*", "block_tokens", block_place(F.col("s.source"), F.col("block"), F.col("passes"), seed)
                      .alias("place")))
    before = F.sum("block_tokens").over(Window.partitionBy("source").orderBy("place")) - F.col("block_tokens")
    left = F.greatest(F.col("exact") - F.col("passes"), F.lit(0.0)) * F.col("tokens")
    return materialize(places.withColumn("taken", (left >= 0.5) & (before < left))
                       .groupBy("source", "weight", "passes")
                       .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))) + 1, F.lit(0)).alias("last_place")))


def _block_of() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS))


def mix_sources(docs: DataFrame, tokens: Column | None = None, entropy: float | None = None,
                max_repeats: float | None = None, token_budget: int | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their weights.

    Adds ``source_weight``, ``turn`` (0 for a document's first pass) and
    ``mix_order`` in [0, 1); columns of these names in ``docs`` are replaced.
    Sorted by ``mix_order``, every stretch of the result holds the sources in
    about their weights.  Without a ``token_budget`` the mix is the smallest
    one in which every document appears; a smaller budget leaves documents
    out.  ``tokens`` measures a document and defaults to its words.  A null
    source is a source of its own.  Copies of a row stay together.
    """
    docs = docs.drop("source_weight", "turn", "mix_order")
    plan = plan_mix(docs, word_count(F.col("text")) if tokens is None else tokens, entropy, max_repeats,
                    token_budget, seed)
    plan = plan.withColumnsRenamed({c: f"_mix_{c}" for c in plan.columns})
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    block, passes, turn = _block_of(), F.col("_mix_passes"), F.col("turn")
    in_last = block_place(F.col("source"), block, passes, seed) < F.col("_mix_last_place")
    times = passes + in_last.cast("int")
    place = block_place(F.col("source"), block, turn, seed)
    within = F.pmod(F.xxhash64("doc_id", "text", "turn"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # All turns of a source, the last one as far as it goes, spread evenly over the mix.
    turns = passes + F.col("_mix_last_place") / F.lit(float(BLOCKS))
    order = (turn + (place + within) / F.lit(float(BLOCKS))) / turns
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_mix_source")))
            .where(times > 0)
            .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), times - 1)))
            .withColumn("source_weight", F.col("_mix_weight"))
            .withColumn("mix_order", order)
            .select(*docs.columns, "source_weight", "turn", "mix_order"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed as evenly as possible with no document repeated more than twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, max_repeats=MAX_REPEATS).select("doc_id", "source", "source_weight", "turn", "mix_order")
