"""The landed input tables, each a Parquet file or folder ``<name>.parquet`` in one data folder."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stakeline.errors import MissingInputError
from stakeline.home_health import ENROLLMENTS, OWNERS, PANEL_SOURCES, QUALITY

SCHEMAS = {
    "source_registry": """
        source_key string, portal string, title_match string, source_role string,
        is_required boolean""",
    "catalog_docs": "doc_id bigint, portal string, pull_date date, body string",
    "api_pages": """
        page_id bigint, portal string, dataset_id string, pull_date date, page_offset bigint,
        page_size int, fetched_at timestamp_ntz, body string""",
    "quality_snapshots": """
        row_ord bigint, snapshot_date date, cms_certification_number_ccn string,
        provider_name string, state string, quality_of_patient_care_star_rating string,
        hhcahps_survey_summary_star_rating string, type_of_ownership string, footnote string,
        source_dataset_id string, loaded_at timestamp_ntz""",
    "owner_snapshots": """
        row_ord bigint, snapshot_date date, enrollment_id string, associate_id_owner string,
        owner_name string, type_owner string, role_code_owner string, role_text_owner string,
        association_date_owner string, percentage_ownership string, source_dataset_id string,
        loaded_at timestamp_ntz""",
    "enrollment_snapshots": """
        row_ord bigint, snapshot_date date, enrollment_id string, ccn string, associate_id string,
        organization_name string, state string, source_dataset_id string,
        loaded_at timestamp_ntz""",
    "archive_rows": """
        row_ord bigint, source_key string, snapshot_date date,
        cells array<struct<raw_header: string, raw_value: string>>""",
    "measure_periods": """
        snapshot_date date, measure_code string, measure_name string, period_start string,
        period_end string""",
    "performance_scores": """
        score_id bigint, ccn string, performance_year int, total_performance_score string,
        published_on date""",
    "owner_reviews": """
        review_id bigint, associate_id_owner string, is_financial boolean, reviewed_on date""",
}

SNAPSHOT_TABLES = {
    QUALITY: "quality_snapshots",
    OWNERS: "owner_snapshots",
    ENROLLMENTS: "enrollment_snapshots",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema, avoiding inference from Parquet footers."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(
            f"{data_dir} has no {name}.parquet. Land that table there, or name another folder."
        ) from error


def read_snapshot_tables(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = PANEL_SOURCES
) -> dict[str, DataFrame]:
    """Read the raw snapshot history of each panel source, keyed by source."""
    return {
        source: read_table(spark, data_dir, SNAPSHOT_TABLES[source])
        for source in sources
    }
