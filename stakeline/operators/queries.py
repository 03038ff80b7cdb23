"""Queries for each step from raw data to the panel, given a session and a data or project path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, when

from stakeline.functions.values import clean_identifier
from stakeline.home_health import DCAT, ENROLLMENTS, OWNERS, PDC, QUALITY, RATINGS
from stakeline.operators import (
    audits,
    conform,
    discovery,
    linkage,
    paging,
    panel,
    releases,
)
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.history import History
from stakeline.plans.project import open_history, open_snapshot_tables, open_table
from stakeline.runtime.scratch import materialize, new_scratch_path
from stakeline.sources import catalogs
from stakeline.sources.outputs import report
from stakeline.sources.pages import PAGE_KEY, count_records, unreadable_pages
from stakeline.sources.tables import read_table

SMOKE_TEST_PAGES = 2


def scan_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog items from both portals and report malformed documents."""
    documents = read_table(spark, data_dir, "catalog_docs")
    malformed = catalogs.find_malformed_documents(documents)
    report(malformed, new_scratch_path(spark, "report"), "unreadable catalog documents")
    return catalogs.scan_catalogs(documents).drop("dataset_id")


def extract_dataset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset ID used to query each catalog item, or null if it has none."""
    return _items(spark, data_dir).select("doc_id", "item_pos", "portal", "dataset_id")


def extract_distribution_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``pdc`` portal's queryable datasets with their distribution IDs."""
    return _queryable_datasets(spark, data_dir, PDC)


def extract_dataset_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``dcat`` portal's queryable datasets with their UUIDs."""
    return _queryable_datasets(spark, data_dir, DCAT)


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog items matching each source's pattern to expose ambiguous patterns."""
    registry = read_table(spark, data_dir, "source_registry")
    return discovery.rank_matches(
        discovery.match_titles(registry, _items(spark, data_dir))
    )


def newest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching catalog item per source and date, even if it has no dataset ID."""
    registry = read_table(spark, data_dir, "source_registry")
    latest = discovery.newest_match(
        discovery.match_titles(registry, _items(spark, data_dir))
    )
    return latest.select(
        "pull_date", "source_key", "doc_id", "item_pos", "title", "dataset_id"
    )


def resolve_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run discovery and return the resolved dataset IDs without writing or logging."""
    return discovery.resolve_sources(_outcomes(spark, data_dir))


def unresolved_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unresolved sources per date, with the reason and whether they block the run."""
    return discovery.unresolved_sources(_outcomes(spark, data_dir))


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five similar titles for each source whose pattern has no match."""
    outcomes = materialize(_outcomes(spark, data_dir), "source-outcomes")
    return discovery.suggest_titles(outcomes, _items(spark, data_dir))


def dataset_id_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog titles that were added, removed or assigned a new ID between pulls."""
    return discovery.dataset_id_rotation(_items(spark, data_dir))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record's fields, deduplicated across retries, and report malformed pages."""
    raw_pages = _pages(spark, data_dir)
    malformed = unreadable_pages(count_records(raw_pages)).select("page_id", *PAGE_KEY)
    report(malformed, new_scratch_path(spark, "report"), "unreadable responses")
    return paging.scan_pages(raw_pages)


def scan_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the ``pdc`` portal's pages as JSON objects, in source order."""
    return _records(spark, data_dir, PDC)


def scan_data_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the ``dcat`` portal's pages as JSON objects, in source order."""
    return _records(spark, data_dir, DCAT)


def limit_pages(
    spark: SparkSession, data_dir: str, max_pages: int = SMOKE_TEST_PAGES
) -> DataFrame:
    """Flag whether each offset is included in its pull, with and without a page limit."""
    limited = paging.limit_pages(paging.page_index(_pages(spark, data_dir)), max_pages)
    return limited.select(
        *PAGE_KEY,
        when(col("record_count").isNotNull(), col("page_id")).alias("page_id"),
        "record_count",
        "in_scan",
        "in_capped_scan",
    )


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pull has no malformed pages, no offset gaps and a valid final page."""
    page_index = paging.page_index(_pages(spark, data_dir))
    return paging.page_completeness_audit(paging.limit_pages(page_index))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived header to its snake_case name and flag name collisions."""
    return releases.header_inventory(read_table(spark, data_dir, "archive_rows"))


def select_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column bound to each logical field in each archived release."""
    return releases.field_bindings(_release_profiles(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the added and removed columns of each archived release and whether it is usable."""
    return releases.schema_drift_report(_release_profiles(spark, data_dir))


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned certification number (CCN) of each rating and enrollment row."""
    history = open_history(spark, data_dir)
    ratings, enrollments = (
        history.raw(source).select(lit(source).alias("source_key"), "row_ord", "ccn")
        for source in (QUALITY, ENROLLMENTS)
    )
    raw_ccns = ratings.union(enrollments).withColumnRenamed("ccn", "raw_ccn")
    return raw_ccns.withColumn("ccn", clean_identifier("raw_ccn"))


def parse_suppressed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw rating or percentage string with its parsed value and frequency."""
    history = open_history(spark, data_dir)
    ratings = audits.number_spellings(history.raw(QUALITY), RATINGS)
    return ratings.union(audits.number_spellings(history.raw(OWNERS), ["pct"]))


def flag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct owner type with its keyword match flag and frequency."""
    history = open_history(spark, data_dir)
    return audits.owner_type_flags(history.raw(OWNERS), history.phrases)


def attach_entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a cleaned agency key to the published performance scores for joining to the panel."""
    return conform.attach_entity_key(open_table(spark, data_dir, "performance_scores"))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quality row that deduplication keeps per panel row, with its load time."""
    quality = conform.type_quality(History.from_tables(spark, data_dir).raw(QUALITY))
    return conform.dedupe_keep_first(quality).select(
        *AGENCY_DATE, "row_ord", "loaded_at"
    )


def conform_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row of ratings per agency and date."""
    return open_history(spark, data_dir).ratings()


def conform_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roster rows with typed columns and a financial-owner flag."""
    rosters = open_history(spark, data_dir).rosters()
    return rosters.select(
        "row_ord",
        "snapshot_date",
        "enrollment_id",
        "owner_id",
        "owner_type",
        "pct",
        "is_financial",
    )


def distinct_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment-to-agency links per date, identifying those that are not one-to-one."""
    enrollments = open_history(spark, data_dir).enrollments()
    return linkage.link_multiplicity(linkage.distinct_bridge(enrollments))


def pair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster's paired enrollment snapshot and the latest one as of the roster date."""
    history = open_history(spark, data_dir)
    rosters = history.raw(OWNERS)
    enrollments = history.raw(ENROLLMENTS)
    as_of_pairs = linkage.pair_snapshots(rosters, enrollments, as_of=True)
    return (
        linkage.pair_snapshots(rosters, enrollments)
        .join(
            as_of_pairs.withColumnRenamed("bridge_date", "known_bridge_date"),
            "snapshot_date",
        )
        .withColumn("looks_ahead", col("bridge_date") > col("snapshot_date"))
    )


def bridge_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roster row to every agency linked to its enrollment."""
    bridged = open_history(spark, data_dir).bridged()
    return bridged.select(
        "row_ord",
        *AGENCY_DATE,
        "bridge_date",
        "enrollment_id",
        "owner_id",
        "pct",
        "is_financial",
    )


def ownership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported ownership per enrollment, including enrollments with no linked agency."""
    rosters = open_history(spark, data_dir).rosters()
    return linkage.ownership_rollup(rosters, ["enrollment_id", "snapshot_date"])


def ownership_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner and financial-owner metrics and the largest stake per agency and roster date."""
    return open_history(spark, data_dir).ownership()


def ownership_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership features using only the enrollments known as of each roster date."""
    return open_history(spark, data_dir).ownership(as_of=True)


def attach_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to point-in-time ownership features, avoiding look-ahead bias."""
    ratings = open_history(spark, data_dir).ratings()
    return panel.attach_ownership(ratings, ownership_features_as_of(spark, data_dir))


def lag_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in both ratings since each agency's previous row."""
    ratings = open_history(spark, data_dir).ratings()
    return panel.lag_deltas(ratings.select(*AGENCY_DATE, *RATINGS), RATINGS)


def rising_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect financial-owner gains and losses between rosters. A missing roster is not a change."""
    return panel.roster_transitions(open_history(spark, data_dir).status_panel())


def order_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the build and return the panel in its published sort order without writing it."""
    return open_history(spark, data_dir).panel(ordered=True)


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster rows and agencies dropped per date when joining rosters to ratings."""
    history = open_history(spark, data_dir)
    quality = conform.type_quality(history.raw(QUALITY))
    return audits.bridge_coverage(quality, history.rosters(), history.enrollments())


def direct_stake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each enrollment's self-reported direct stakes sum to 100 percent."""
    return audits.direct_stake_audit(open_history(spark, data_dir).rosters())


def keyword_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how key panel metrics change when each financial-owner phrase is excluded in turn."""
    history = open_history(spark, data_dir)
    quality = conform.type_quality(history.raw(QUALITY))
    rosters = history.rosters()
    enrollments = history.enrollments()
    return audits.keyword_sensitivity(quality, rosters, enrollments, history.phrases)


def snapshot_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed and unchanged rows between raw snapshots to detect stale downloads."""
    return audits.snapshot_row_changes(open_snapshot_tables(spark, data_dir))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.scan_catalogs(read_table(spark, data_dir, "catalog_docs"))


def _queryable_datasets(spark: SparkSession, data_dir: str, portal: str) -> DataFrame:
    items = (
        _items(spark, data_dir)
        .where(col("portal") == portal)
        .dropna(subset="dataset_id")
    )
    return items.select("doc_id", "item_pos", "pull_date", "title", "dataset_id")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_table(spark, data_dir, "source_registry")
    documents = read_table(spark, data_dir, "catalog_docs")
    return discovery.source_outcomes(
        registry, documents, catalogs.scan_catalogs(documents)
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def _records(spark: SparkSession, data_dir: str, portal: str) -> DataFrame:
    raw_pages = _pages(spark, data_dir).where(col("portal") == portal)
    return (
        paging.scan_records(raw_pages)
        .drop("portal")
        .withColumn("record", to_json("record"))
    )


def _release_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.profile_releases(read_table(spark, data_dir, "archive_rows"))
