"""Removal of the lines that a site repeats on many of its pages, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, require_positive
from ambit.functions.names import make_temp_column_name
from ambit.limits import estimate_narrow_row_count
from ambit.llm.columns import WORD_PATTERN, let, null_to_empty, with_struct_fields
from ambit.operators.joins import lookup_join
from ambit.scratch import checkpointed

# An edited line is known by its first or last characters: about four words, which few edits touch both of.
LINE_AFFIX_CHARS = 24
# A page that shares less of its text cannot reach the similarity at which near copies are merged.
_NEAR_DUPLICATE_THRESHOLD = 0.8


def extract_host(url: Column | str) -> Column:
    """The host of a URL in lower case; null if it has none or cannot be read."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    ratio: float = 0.01,
    least_pages: int = 2,
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from ``text``; add the page's former ``n_lines`` and its ``n_dropped``.

    A line is boilerplate on a host if more than ``ratio`` of the host's pages contain it, and at
    least ``least_pages``, since on a small host one page alone exceeds the ratio. Lines end at ``\\n`` and
    are compared exactly, by a 64-bit hash. A page counts once for a line, however often it has it.

    Copies do not make their own body boilerplate. Equal texts are one page of their host. A page is a
    near copy if four fifths of its bytes lie in lines whose start or end is that frequent on the host,
    and all near copies that have a line count once for it. So they keep their body, and still lose the
    lines that other pages repeat. A template that fills four fifths of all its pages stays likewise.

    Only hashes and lengths are shuffled for counting, by page or line, so a hot host spreads over all
    tasks. A host has fewer boilerplate lines than its mean lines per page divided by ``ratio``, however
    many pages it has. These lists are joined to the pages, which are cleaned row by row, at any length.

    Every row is returned. The null text is a page too, and the null host is one host. Lines without
    a word always stay. A null text stays null; a text that is all boilerplate becomes empty.
    """
    require_positive(ratio=ratio)
    require_at_least(1, least_pages=least_pages)
    site = make_temp_column_name("site", pages)
    common = make_temp_column_name("common", pages)
    # Wrapped in a struct, a null host joins with itself.
    placed = pages.withColumn(site, F.struct(host.alias("host")))
    lists = _find_boilerplate_hashes(
        placed.select(F.col(site).alias("site"), F.col(text).alias("text")),
        ratio,
        least_pages,
    )

    def cleaned(lines: Column) -> Column:
        def summary(kept: Column) -> Column:
            n_lines, n_kept = (
                F.coalesce(F.array_size(part), F.lit(0)).cast("bigint")
                for part in (lines, kept)
            )
            rejoined = F.array_join(kept, "\n").alias(text)
            return F.struct(
                rejoined,
                n_lines.alias("n_lines"),
                (n_lines - n_kept).alias("n_dropped"),
            )

        def is_content(line: Column) -> Column:
            return F.col(common).isNull() | ~let(
                F.xxhash64(line), lambda code: _sorted_contains(F.col(common), code)
            )

        return let(F.filter(lines, is_content), summary)

    joined = lookup_join(placed, lists.toDF(site, common), [site], "left")
    return with_struct_fields(joined, let(F.split(text, "\n"), cleaned)).drop(
        site, common
    )


def _find_boilerplate_hashes(
    pages: DataFrame, ratio: float, least_pages: int
) -> DataFrame:
    """Each ``site`` that has boilerplate, with the sorted hashes of those lines."""
    distinct = pages.select(
        "site", F.xxhash64("text"), _fingerprint_lines("text").alias("lines")
    ).distinct()
    outlines = checkpointed(distinct.select("site", "lines"))
    totals = (
        outlines.groupBy("site")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= least_pages)
    )
    totals = checkpointed(totals)
    total_rows = estimate_narrow_row_count(totals)

    def frequent(rows: DataFrame, codes: Column, n_with: Column) -> DataFrame:
        counts = (
            rows.withColumn("code", F.explode(codes))
            .groupBy("site", "code")
            .agg(n_with.alias("count"))
        )
        shares = lookup_join(
            counts.where(F.col("count") >= least_pages),
            totals,
            ["site"],
            lookup_rows=total_rows,
        )
        above = shares.where(F.col("count") / F.col("n_pages") > ratio)
        return above.groupBy("site").agg(
            F.sort_array(F.collect_list("code")).alias("frequent")
        )

    def is_shared(line: Column) -> Column:
        return _sorted_contains(F.col("frequent"), line["head"]) | _sorted_contains(
            F.col("frequent"), line["tail"]
        )

    def verdict(shared: Column) -> Column:
        is_copy = (
            F.try_divide(_sum_line_bytes(shared), _sum_line_bytes(F.col("lines")))
            >= _NEAR_DUPLICATE_THRESHOLD
        )
        return F.struct(
            F.array_distinct(shared["code"]).alias("shared"), is_copy.alias("is_copy")
        )

    ends = frequent(outlines, F.array_union("lines.head", "lines.tail"), F.count("*"))
    # The ends of a frequent line are frequent too, so no other lines need counting.
    judged = with_struct_fields(
        lookup_join(outlines, ends, ["site"]),
        let(F.filter("lines", is_shared), verdict),
    )
    return frequent(
        judged, F.col("shared"), F.expr("count_if(NOT is_copy) + int(any(is_copy))")
    )


def _fingerprint_lines(text: str) -> Column:
    """For each line that has a word: its hash, those of its two ends, and its size."""

    def described(line: Column) -> Column:
        head, tail = (
            F.xxhash64(end(F.trim(line), F.lit(LINE_AFFIX_CHARS)))
            for end in (F.left, F.right)
        )
        size = F.octet_length(line).alias("size")
        return F.struct(
            F.xxhash64(line).alias("code"), head.alias("head"), tail.alias("tail"), size
        )

    return F.transform(
        F.filter(
            F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        described,
    )


def _sum_line_bytes(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])


def _sorted_contains(values: Column, wanted: Column) -> Column:
    """Binary search in a sorted array that is not empty. A linear one would be quadratic on long pages."""

    def advance(place: Column, bit: Column) -> Column:
        further = place + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(values, further) <= wanted, further).otherwise(place)

    bits = F.sequence(F.ceil(F.log2(F.size(values))).cast("int"), F.lit(0))
    return values[F.aggregate(bits, F.lit(0), advance)] == wanted
