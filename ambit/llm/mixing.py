"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.evaluation import evaluate_once
from ambit.functions.names import make_temp_column_name
from ambit.llm.columns import uniform, split_words
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import with_row_number, with_running_totals
from ambit.scratch import checkpointed

# Fallback for a missing or non-positive preference. These documents are sampled last.
_MIN_PREFERENCE = 1e-12


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to the sorted sources, nulls last."""
    sources = checkpointed(docs.select(F.col(source_col).alias("source")).distinct())
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    return numbered.select(
        "source", F.lit(list(weights))[F.col("place") % len(weights)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's word count (``size``), ``source_size``, ``target`` and number of ``copies`` in the mix.

    The budget, ``share`` times the total word count, is split across sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``most_copies`` times the source size, and the
    excess is redistributed to the other sources by weight.

    Every document gets one copy for each time its whole source fits in the target. The inclusion
    probability of an extra copy is proportional to ``preference(size)``, which may also reference
    other columns; the default downweights very short documents. A probability of 1 guarantees the
    extra copy. The remaining documents are selected in order of Pareto rank: the odds of a uniform
    random value divided by the odds of inclusion. The sample size is fixed in words, so a source
    misses its target by at most half a document. Ranks are range-partitioned and sorted without the
    text, which spreads out skewed sources, and only each source's cutoff rank is joined back.

    Random values depend only on ``seed``, key and text, so reruns are deterministic and duplicate
    rows are sampled together as one document. Null is treated as a regular source. Sources without
    a positive weight get no copies, nor do null or empty texts, whose size is 0.
    """
    require_at_least(0, share=share)
    require_at_least(1, most_copies=most_copies)
    group_col, doc_col, quota_col = (
        make_temp_column_name(hint, docs) for hint in ("group", "doc", "quota")
    )
    with_size = docs.withColumn(
        doc_col, evaluate_once(F.size(split_words(text_col)).cast("bigint"))
    )
    size = F.col(doc_col)
    random_value = uniform(key_col, text_col, seed=seed)
    doc_weight = F.greatest(
        F.nanvl(preference(size).cast("double"), F.lit(0.0)), F.lit(_MIN_PREFERENCE)
    )
    stats = F.struct(
        size.alias("size"), doc_weight.alias("preference"), random_value.alias("draw")
    )
    # Wrap the source in a struct to make the join key null-safe.
    with_stats = with_size.withColumns(
        {group_col: F.struct(F.col(source_col).alias("source")), doc_col: stats}
    )

    doc_stats = checkpointed(
        with_stats.select(F.col(group_col).alias("group"), F.col(doc_col).alias("doc"))
    )
    quotas = _with_cutoff_rank(
        _compute_quotas(doc_stats, weights, share, most_copies), doc_stats
    )
    joined = lookup_join(
        with_stats, quotas.toDF(group_col, quota_col), [group_col], "left"
    )
    quota, doc = F.col(quota_col), F.col(doc_col)
    is_sampled = F.coalesce(
        _pareto_rank(doc, quota) <= quota["last_rank"], F.lit(False)
    )
    output_columns = {
        "size": doc["size"],
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": F.when(doc["size"] > 0, quota["whole"] + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int"),
    }
    return joined.withColumns(output_columns).drop(group_col, doc_col, quota_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn("copy", F.explode(copy_indices))


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, share: float, most_copies: int
) -> DataFrame:
    """Compute each source's ``quota``: its target, full copies (``whole``) and remaining words (``rest``)."""
    totals = doc_stats.groupBy("group").agg(
        F.sum("doc.size").alias("source_size"),
        F.sum(F.col("doc.size") * F.col("doc.preference")).alias("preferred"),
    )
    weight_sums = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpointed(
        totals.join(weight_sums, "group", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    size = F.col("source_size")
    words_per_weight = _solve_words_per_weight(sources, share, most_copies)
    target = F.when(
        F.col("weight") > 0,
        F.least(F.col("weight") * words_per_weight, size * most_copies),
    ).otherwise(0.0)
    full_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    remainder = target - full_copies * size
    # Cast to single precision to mask rounding differences caused by summation order.
    unit_prob = F.try_divide(remainder, F.col("preferred")).cast("float")
    fields = {
        "source_size": size,
        "target": target,
        "whole": full_copies,
        "rest": remainder,
        "unit_chance": unit_prob,
    }
    return sources.select(
        "group",
        F.struct(*(value.alias(name) for name, value in fields.items())).alias("quota"),
    )


def _solve_words_per_weight(
    sources: DataFrame, share: float, most_copies: int
) -> float:
    """Use water-filling to find the words per unit of weight at which the capped targets exhaust the budget."""
    level = 0.0
    cap = F.col("source_size") * most_copies
    while True:
        is_capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (share * total_words - capped_words) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _pareto_rank(doc: Column, quota: Column) -> Column:
    """Return the odds ratio of the random value to the inclusion probability: 0 at probability 1, null at 0."""
    inclusion_prob = F.least(doc["preference"] * quota["unit_chance"], F.lit(1.0))
    rank = F.try_divide(
        doc["draw"] * (1 - inclusion_prob), (1 - doc["draw"]) * inclusion_prob
    )
    return F.when(doc["size"] > 0, rank)


def _with_cutoff_rank(quotas: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add ``last_rank`` to each quota: the cutoff at which the cumulative word count is closest to ``rest``."""
    rank = _pareto_rank(F.col("doc"), F.col("quota")).alias("rank")
    ranked = lookup_join(doc_stats, quotas, ["group"]).select(
        "group", "quota.rest", rank, "doc.size"
    )
    rank_sizes = (
        ranked.where("rank IS NOT NULL")
        .groupBy("group", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    cumulative, _ = with_running_totals(
        rank_sizes, ["group", "rank"], {"running": F.col("size")}
    )
    offsets = cumulative.groupBy("group").agg(
        F.min(F.col("running") - F.col("size")).alias("start")
    )
    sampled = lookup_join(cumulative, offsets, ["group"]).where(
        "running - start - size / 2 <= rest"
    )
    cutoffs = sampled.groupBy("group").agg(F.max("rank").alias("last_rank"))
    return quotas.join(cutoffs, "group", "left").select(
        "group", F.col("quota").withField("last_rank", F.col("last_rank"))
    )
