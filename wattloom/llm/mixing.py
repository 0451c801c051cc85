"""Mix sources to target weights using hash-based sampling. Runs entirely in the JVM, without sorting documents.

Every document gets a deterministic pseudo-random priority. Each source is included for as many full passes as its
target allows, and the remainder comes from the documents whose priority is below a threshold. For a given seed, the
mix for a smaller budget is therefore a subset of the mix for any larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.frames import join_annotations, text_or_empty
from wattloom.llm.scratch import ScratchDir, save
from wattloom.tuning import broadcast_if_small

_PRIORITY_BITS = 60
_BUCKET_BITS = 12


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _sampling_priority(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _PRIORITY_BITS
    )


def _source_key() -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return F.array(F.col("source").cast("string"))


@dataclass(frozen=True)
class MixPlan:
    """Quotas per budget and source: ``source_size``, ``target``, full ``passes`` and the partial-pass ``threshold``."""

    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allot(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` (how many times the document is sampled)."""
        if budget not in self.budgets:
            raise ValueError(
                f"the plan covers the budgets {self.budgets}, not {budget}"
            )
        quotas = broadcast_if_small(self.quotas).filter(F.col("budget") == budget)
        quotas = quotas.select(
            "key",
            "source_size",
            "target",
            F.struct("passes", "threshold").alias("copies"),
        )
        copies = F.col("copies.passes") + (
            _sampling_priority(self.seed) < F.col("copies.threshold")
        ).cast("long")
        allocations = join_annotations(docs, _source_key(), quotas, "key")
        return allocations.withColumns(
            {"size": _word_count(), "copies": F.coalesce(copies, F.lit(0))}
        )

    def draw(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled mix: each row of ``docs``, unchanged, once per allocated copy."""
        allocations = self.allot(
            docs.select("doc_id", "text", "source", F.struct("*").alias("document")),
            budget,
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return allocations.select("document", repeats).select("document.*")


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_passes: float
) -> Column:
    """Allocate ``word_budget`` by weight, redistributing the excess until no source exceeds its limit."""
    limit = F.col("source_size") * float(max_passes)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            return F.least(weight * scale, limit)
        scale = next_scale


def _find_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each source and budget, find the priority threshold whose cumulative size is closest to ``wanted``.

    Each iteration builds a size histogram over the next bits of the priority, only within the boundary bucket.
    """
    pending = targets.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    cumulative_window = Window.partitionBy("key", "budget").orderBy("prefix")
    for shift in range(_PRIORITY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed_sizes = sizes.withColumn(
            "prefix", F.shiftright("priority", shift + _BUCKET_BITS)
        )
        histogram = (
            prefixed_sizes.join(broadcast_if_small(pending), ["key", "prefix"])
            .groupBy(
                "key",
                "budget",
                "wanted",
                F.shiftright("priority", shift).alias("prefix"),
            )
            .agg(
                F.sum("size").alias("size"),
                (F.min("priority") < F.max("priority")).alias("divisible"),
            )
            .withColumn(
                "wanted",
                F.col("wanted") - F.sum("size").over(cumulative_window) + F.col("size"),
            )
        )
        boundary = scratch.save(histogram.filter("wanted > 0 AND wanted <= size"))
        include_boundary = (2 * F.col("wanted") >= F.col("size")).cast("long")
        threshold = F.shiftleft(F.col("prefix") + include_boundary, shift).alias(
            "threshold"
        )
        resolved.append(
            boundary.filter("NOT divisible").select("key", "budget", threshold)
        )
        pending = boundary.filter("divisible").select(
            "key", "budget", "wanted", "prefix"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of ``docs`` by ``weights`` (``source``, ``weight``), for budgets given as fractions of all words.

    Words are split on ASCII whitespace. No source contributes more than ``max_passes`` times its word count, and
    each ends up within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. A null or empty text has size 0. Rows with the same id and text are all counted, and are sampled
    the same number of times.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    weights = weights.filter("weight > 0").groupBy(_source_key().alias("key"))
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    with ScratchDir(docs.sparkSession) as scratch:
        sizes = docs.select(
            _source_key().alias("key"),
            _sampling_priority(seed).alias("priority"),
            _word_count().alias("size"),
        )
        sizes = scratch.save(sizes)
        sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = scratch.save(
            sources.join(weights, "key", "left").fillna({"weight": 0.0})
        )
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0

        targets = [
            F.struct(
                F.lit(budget).alias("budget"),
                _allocate_targets(sources, budget * total_words, max_passes).alias(
                    "target"
                ),
            )
            for budget in budgets
        ]
        quotas = sources.select("key", "source_size", F.inline(F.array(*targets)))
        quotas = quotas.withColumn(
            "passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        remainder = F.round(
            F.col("target") - F.col("passes") * F.col("source_size")
        ).cast("long")
        thresholds = _find_sampling_thresholds(
            sizes, quotas.select("key", "budget", remainder.alias("wanted")), scratch
        )
        return MixPlan(
            save(
                quotas.join(thresholds, ["key", "budget"], "left").fillna(
                    {"threshold": 0}
                )
            ),
            budgets,
            seed,
        )
