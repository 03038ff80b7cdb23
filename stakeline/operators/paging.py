"""Select the landed responses that belong to a pull and check the pull for completeness.

Pages can be heavily skewed toward one pull, so no window here spans all of a pull's pages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    max_by,
    when,
)

from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup, top_n_per_key
from stakeline.sources.pages import (
    PAGE_KEY,
    PULL_KEY,
    count_records,
    decode_pages,
    page_records,
)

OFFSETS_PER_BLOCK = 1_000_000


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one response per offset: the first readable attempt, or else an unreadable one."""
    return deduplicate_by_key(
        pages, PAGE_KEY, [col("record_count").isNull(), "page_id"]
    )


def deduplicate_responses(
    landed: DataFrame, response_counts: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`deduplicate_pages` to raw responses, shuffling only offsets with duplicates.

    ``response_counts`` optionally provides a precomputed ``count`` of responses per offset.
    """
    if response_counts is None:
        response_counts = landed.groupBy(*PAGE_KEY).count()
    retry_keys = materialize(
        response_counts.where(col("count") > 1).select(*PAGE_KEY), "retries"
    )
    duplicates = count_records(join_lookup(landed, retry_keys, PAGE_KEY, "left_semi"))
    deduplicated = deduplicate_pages(duplicates).drop("record_count")
    return join_lookup(landed, retry_keys, PAGE_KEY, "left_anti").unionByName(
        deduplicated
    )


def page_index(landed: DataFrame) -> DataFrame:
    """Materialize the sizes of the deduplicated pages so that bodies are parsed only once."""
    sizes = count_records(landed).select(
        *PAGE_KEY, "page_id", "page_size", "record_count"
    )
    return materialize(deduplicate_pages(sizes), "page-index")


def scan_records(landed: DataFrame) -> DataFrame:
    """Explode deduplicated pages to one row per record, with its dataset offset as ``row_ord``."""
    pages = decode_pages(deduplicate_responses(landed)).select(
        *PAGE_KEY, "page_id", "records"
    )
    row_ord = col("page_offset") + col("position")
    return page_records(pages).select(
        "page_id", *PULL_KEY, row_ord.alias("row_ord"), "record"
    )


def scan_pages(landed: DataFrame) -> DataFrame:
    """Explode :func:`scan_records` to one row per field, so that all datasets share one schema."""
    fields = explode("record").alias("raw_header", "raw_value")
    return scan_records(landed).select("page_id", *PULL_KEY, "row_ord", fields)


def limit_offsets(offsets: DataFrame, max_pages: int | None) -> DataFrame:
    """Keep each pull's lowest ``max_pages`` offsets; 0 or None keeps all.

    ``offsets`` must have one row per offset.
    """
    if not max_pages:
        return offsets
    return top_n_per_key(offsets, PULL_KEY, ["page_offset"], max_pages, "_page").drop(
        "_page"
    )


def limit_pages(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Flag the deduplicated pages that fall within their pull's scan range.

    ``in_scan`` is true up to and including the first short page; gaps and unreadable pages do not
    end the scan. ``in_capped_scan`` also stops after ``max_pages`` offsets; 0 or None means no cap.
    ``has_end`` indicates whether the pull has a short page.
    """
    count = col("record_count")
    offset = col("page_offset")
    is_short = (count < col("page_size")) | (count == 0)
    limits = pages.groupBy(*PULL_KEY).agg(F.min(when(is_short, offset)).alias("_end"))
    within_cap = lit(True)
    if max_pages:
        capped = limit_offsets(pages.select(*PAGE_KEY), max_pages)
        limits = limits.join(
            capped.groupBy(*PULL_KEY).agg(F.max(offset).alias("_cap")), PULL_KEY
        )
        within_cap = offset <= col("_cap")
    in_scan = coalesce(offset <= col("_end"), lit(True))
    return join_lookup(pages, limits, PULL_KEY).select(
        *pages.columns,
        in_scan.alias("in_scan"),
        (in_scan & within_cap).alias("in_capped_scan"),
        col("_end").isNotNull().alias("has_end"),
    )


def page_completeness_audit(
    flagged_pages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count each pull's unreadable pages, gaps and surplus pages in :func:`limit_pages` output.

    A gap occurs when a page does not start where the previous one ended. Pages are compared within
    blocks of offsets, then each block's first page is compared with the end of the previous block.
    """
    in_scan = col("in_scan")
    offset = col("page_offset")
    page_end = offset + col("record_count")
    block_window = Window.partitionBy(*PULL_KEY, "block").orderBy(offset)
    blocks = (
        flagged_pages.withColumn("block", floor(offset / offsets_per_block))
        .withColumn("is_gap", in_scan & (offset != lag(page_end).over(block_window)))
        .groupBy(*PULL_KEY, "block")
        .agg(
            F.min(when(in_scan, offset)).alias("start"),
            max_by(page_end, offset).alias("end"),
            count_if(in_scan).alias("pages"),
            F.sum(when(in_scan, col("record_count"))).alias("records"),
            count_if(in_scan & col("record_count").isNull()).alias("unreadable"),
            count_if("is_gap").alias("inner_gaps"),
            count_if(~in_scan).alias("surplus"),
            F.max("has_end").alias("has_end"),
        )
    )
    pull_window = Window.partitionBy(*PULL_KEY).orderBy("block")
    return (
        blocks.withColumn(
            "opens_with_gap", col("start") != lag("end", 1, 0).over(pull_window)
        )
        .groupBy(*PULL_KEY)
        .agg(
            F.sum("pages").alias("page_count"),
            coalesce(F.sum("records"), lit(0)).alias("record_count"),
            F.sum("unreadable").alias("unreadable_count"),
            (F.sum("inner_gaps") + count_if("opens_with_gap")).alias("gap_count"),
            F.max("has_end").alias("has_end"),
            F.sum("surplus").alias("surplus_count"),
        )
        .withColumn(
            "is_complete",
            col("has_end") & (col("unreadable_count") + col("gap_count") == 0),
        )
    )
