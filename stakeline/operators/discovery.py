"""Resolve the current dataset ID of each registered source by its catalog title.

The publisher rotates IDs with every release, so a source is registered by a title substring and
re-resolved on each pull date. ``items`` is the output of ``scan_catalogs`` throughout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    least,
    levenshtein,
    lit,
    lower,
    sequence,
    substring,
    transform,
    when,
)

from stakeline.functions.text import first_word
from stakeline.home_health import PORTALS
from stakeline.operators.calendars import all_dates, calendar
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import (
    deduplicate_by_key,
    join_lookup,
    rank_within_key,
    salted_join,
    top_n_per_key,
)

SOURCE_RUN = ["pull_date", "source_key"]
MAX_SUGGESTIONS = 5
MIN_SIMILARITY_PERCENT = 30

# Broadcast the registry if it is within both limits. Otherwise, use an n-gram index of the titles.
MAX_BROADCAST_SOURCES = 1000
MAX_BROADCAST_CHARACTERS = 1_000_000
NGRAM_LENGTH = 8


def match_titles(registry: DataFrame, items: DataFrame) -> DataFrame:
    """Return every item on a source's portal whose title contains its pattern, ignoring case.

    The registry's size is computed first. A small one is broadcast to avoid shuffling the items.
    For a large one, each pattern is joined only to titles that contain its least frequent n-gram.
    """
    patterns = registry.select(
        "source_key", "portal", lower("title_match").alias("_pattern")
    )
    normalized = items.withColumn("_title", lower("title"))
    num_sources, num_chars, ngram_lengths = patterns.agg(
        count("*"),
        coalesce(F.sum(F.length(concat_ws("", *patterns.columns))), lit(0)),
        collect_set(_ngram_length()),
    ).first()
    if num_sources <= MAX_BROADCAST_SOURCES and num_chars <= MAX_BROADCAST_CHARACTERS:
        matches = normalized.join(broadcast(patterns), "portal").where(
            _contains_pattern()
        )
    else:
        titles = materialize(normalized.select("portal", "_title").distinct(), "titles")
        matches = normalized.join(
            _match_by_ngram(patterns, titles, ngram_lengths), titles.columns
        )
    return matches.drop("_title", "_pattern")


def rank_matches(matches: DataFrame) -> DataFrame:
    """Rank and count matches per source and pull date, most recently modified first."""
    candidates = matches.select(*SOURCE_RUN, "doc_id", "item_pos", "title", "modified")
    return rank_within_key(
        candidates, SOURCE_RUN, _newest_first(), "match_rank", "match_count"
    )


def newest_match(matches: DataFrame) -> DataFrame:
    """Return the last modified match per source and pull date, breaking ties by catalog order."""
    return deduplicate_by_key(matches, SOURCE_RUN, _newest_first())


def source_outcomes(
    registry: DataFrame, documents: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the resolution status of every source on every catalog date.

    ``reason`` is null for a resolved source, else ``bad_portal``, ``no_match`` or ``no_id``. If the
    best match has no ID, there is no fallback to the next, as that would silently pull stale data.
    """
    best_matches = newest_match(match_titles(registry, items)).select(
        *SOURCE_RUN, "dataset_id", col("title").alias("matched_title"), "modified"
    )
    is_unknown_portal = ~col("portal").isin(*PORTALS)
    reason = (
        when(is_unknown_portal, "bad_portal")
        .when(col("matched_title").isNull(), "no_match")
        .when(col("dataset_id").isNull(), "no_id")
    )
    return (
        registry.withColumn("dates", all_dates(documents, "pull_date"))
        .select(
            explode("dates").alias("pull_date"),
            "source_key",
            "portal",
            "title_match",
            coalesce("is_required", lit(True)).alias("is_required"),
        )
        .join(best_matches, SOURCE_RUN, "left")
        .withColumn("reason", reason)
        .withColumn(
            "stops_run", is_unknown_portal | (col("is_required") & isnotnull("reason"))
        )
    )


def resolve_sources(outcomes: DataFrame) -> DataFrame:
    """Return the resolved sources for each pull date that has no fatal failure."""
    return (
        outcomes.withColumn(
            "is_stopped", F.max("stops_run").over(Window.partitionBy("pull_date"))
        )
        .where(col("reason").isNull() & ~col("is_stopped"))
        .select(*SOURCE_RUN, "portal", "dataset_id", "matched_title", "modified")
    )


def unresolved_sources(outcomes: DataFrame) -> DataFrame:
    """Return all resolution failures for each pull date, not just the first."""
    return outcomes.where(col("reason").isNotNull()).select(
        *SOURCE_RUN, "is_required", "reason", "matched_title", "stops_run"
    )


def suggest_titles(outcomes: DataFrame, items: DataFrame) -> DataFrame:
    """Suggest similar titles for each unmatched source.

    Titles are ranked by normalized edit distance. If none meets the similarity threshold, fall
    back to titles that contain the pattern's first word, in catalog order.
    """
    unmatched = outcomes.where(col("reason") == "no_match").select(
        *SOURCE_RUN, "portal", "title_match"
    )
    # There are at most two catalogs per date, so their list is safe to broadcast.
    catalogs = unmatched.where(col("portal").isin(*PORTALS)).select(
        "portal", "pull_date"
    )
    catalogs = catalogs.distinct()
    titles = deduplicate_by_key(
        items.where(col("title") != "")
        .join(broadcast(catalogs), ["portal", "pull_date"], "left_semi")
        .select("portal", "pull_date", "title", "doc_id", "item_pos"),
        ["portal", "pull_date", "title"],
        ["doc_id", "item_pos"],
    )
    max_length = greatest(F.length("title"), F.length("title_match")).cast("bigint")
    min_length = least(F.length("title"), F.length("title_match")).cast("bigint")
    edit_distance = col("edits")
    passes_length_filter = 100 * min_length >= MIN_SIMILARITY_PERCENT * max_length
    meets_threshold = (
        100 * (max_length - edit_distance) >= MIN_SIMILARITY_PERCENT * max_length
    )
    is_similar = col("similarity").isNotNull()
    candidates = (
        salted_join(
            materialize(titles, "titles"), unmatched, ["portal", "pull_date"], "title"
        )
        .withColumn(
            "edits", when(passes_length_filter, levenshtein("title_match", "title"))
        )
        .withColumn("similarity", when(meets_threshold, 1 - edit_distance / max_length))
        .where(is_similar | lower("title").contains(lower(first_word("title_match"))))
    )
    order = [desc_nulls_last("similarity"), when(is_similar, col("title"))]
    top_candidates = top_n_per_key(
        candidates,
        SOURCE_RUN,
        [*order, "doc_id", "item_pos"],
        MAX_SUGGESTIONS,
        "suggestion_rank",
    )
    any_similar = F.max(is_similar).over(Window.partitionBy(*SOURCE_RUN))
    return (
        top_candidates.withColumn("any_similar", any_similar)
        .where(is_similar == col("any_similar"))
        .select(
            *SOURCE_RUN,
            "suggestion_rank",
            "title",
            "similarity",
            when(is_similar, "similar").otherwise("first_word").alias("basis"),
        )
    )


def dataset_id_rotation(items: DataFrame) -> DataFrame:
    """Return titles added, removed or assigned a new ID since the portal's previous pull."""
    keys = ["portal", "pull_date", "title"]
    titled_items = items.where(col("title") != "")
    titles = materialize(
        deduplicate_by_key(titled_items, keys, _newest_first()).select(
            *keys, "dataset_id"
        ),
        "listed-titles",
    )
    dated = join_lookup(
        titles, calendar(titles, ["portal"], "pull_date"), ["portal", "pull_date"]
    )
    current = dated.where(col("previous_date").isNotNull()).select(
        *keys, col("dataset_id").alias("new_dataset_id"), lit(True).alias("is_listed")
    )
    previous = dated.where(col("next_date").isNotNull()).select(
        "portal",
        col("next_date").alias("pull_date"),
        "title",
        col("dataset_id").alias("old_dataset_id"),
        lit(True).alias("was_listed"),
    )
    change_kind = (
        when(col("was_listed").isNull(), "added")
        .when(col("is_listed").isNull(), "removed")
        .when(~col("old_dataset_id").eqNullSafe(col("new_dataset_id")), "rotated")
    )
    return (
        current.join(previous, keys, "full")
        .select(
            *keys, change_kind.alias("change_kind"), "old_dataset_id", "new_dataset_id"
        )
        .where(col("change_kind").isNotNull())
    )


def _match_by_ngram(
    patterns: DataFrame, titles: DataFrame, ngram_lengths: list[int]
) -> DataFrame:
    """Match via an n-gram index. Exact, since a matching title has all of the pattern's n-grams."""
    join_keys = ["portal", "_piece"]
    title_ngrams = concat(*(_ngrams("_title", lit(length)) for length in ngram_lengths))
    index = materialize(
        titles.withColumn("_piece", explode(title_ngrams)), "title-pieces"
    )
    pattern_ngrams = patterns.withColumn(
        "_piece", explode(_ngrams("_pattern", _ngram_length()))
    )
    rarest_ngrams = deduplicate_by_key(
        join_lookup(
            pattern_ngrams, index.groupBy(*join_keys).count(), join_keys, "left"
        ),
        ["source_key"],
        [asc_nulls_first("count"), "_piece"],
    )
    candidates = salted_join(index, rarest_ngrams.drop("count"), join_keys, "_title")
    return candidates.where(_contains_pattern()).drop("_piece")


def _ngrams(text: str, length: Column) -> Column:
    last_start = F.length(text) - length + 1
    starts = when(last_start > 0, sequence(lit(1), last_start)).otherwise(array())
    return array_distinct(
        transform(starts, lambda start: substring(text, start, length))
    )


def _ngram_length() -> Column:
    return least(F.length("_pattern"), lit(NGRAM_LENGTH))


def _contains_pattern() -> Column:
    return col("_title").contains(col("_pattern"))


def _newest_first() -> list[Column]:
    return [desc_nulls_last("modified"), asc("doc_id"), asc("item_pos")]
