"""Keeping wide rows out of a join's shuffle when they cannot have a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.names import make_temp_column_name
from ambit.limits import get_limits
from ambit.llm.columns import let
from ambit.scratch import checkpointed

_BITS_PER_KEY = 3
_MIN_FILTER_WORDS = 1 << 16
# A broadcast becomes a hash table. A row for each word would make it five to eight times as large.
_WORDS_PER_ROW = 256


def split_by_bloom_filter(
    rows: DataFrame, partners: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among the ``partners``, and those whose key is certainly not.

    Neither part is shuffled. The partners set bits in a blocked Bloom filter (Putze, Sanders and
    Singler, 2007) of a word for each, but at most ``broadcast_rows`` words. With five partners
    for each word, about 1 in 70 other rows lands in the first part; with a hundred, nearly all do.
    Null is a key like any other. The partners are read twice.
    """
    word, bits = (
        make_temp_column_name(hint, rows, partners) for hint in ("word", "bits")
    )
    n_words = min(
        max(partners.count(), _MIN_FILTER_WORDS), get_limits(rows).broadcast_rows
    )
    place = F.pmod(F.xxhash64(key), F.lit(n_words))
    slot = (place % _WORDS_PER_ROW).cast("int")
    first = place - slot
    mask = F.lit(0).cast("bigint")
    for draw in range(_BITS_PER_KEY):
        position = F.pmod(F.xxhash64(key, F.lit(draw)), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    words = partners.groupBy(first.alias("first"), slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )
    packed = checkpointed(_pack_filter_words(words)).toDF(word, bits)
    probed = rows.join(F.broadcast(packed), first == F.col(word), "left")
    may_match = F.col(bits)[slot].bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(may_match).drop(word, bits), probed.where(~may_match).drop(
        word, bits
    )


def _pack_filter_words(words: DataFrame) -> DataFrame:
    """For each ``first`` word, an array of the ``bits`` from there on, by ``slot``. An unused word is null."""
    used = F.map_from_entries(F.collect_list(F.struct("slot", "bits")))
    slots = F.sequence(F.lit(0), F.lit(_WORDS_PER_ROW - 1))
    return words.groupBy("first").agg(
        let(used, lambda bits: F.transform(slots, lambda n: bits[n])).alias("bits")
    )
