"""Quarantine the raw quality rows that the build drops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from stakeline.errors import StakelineError
from stakeline.home_health import PANEL_FIELDS, QUALITY
from stakeline.operators.audits import validate_quality_rows
from stakeline.operators.conform import conform_quality, type_quality
from stakeline.operators.headers import select_by_alias
from stakeline.plans.project import Project
from stakeline.sources.outputs import overwrite


def quarantine_quality_rows(project: Project, raw_df: DataFrame) -> DataFrame:
    """Validate raw quality rows, write the problems and the dropped rows, and return the problems.

    Raises if the quarantined and retained row counts do not reconcile with the input count.
    """
    mapped_df = select_by_alias(raw_df, PANEL_FIELDS[QUALITY])
    validation_df = validate_quality_rows(type_quality(mapped_df))
    problems_df = overwrite(validation_df, project.report("quality_problems"))
    drop_reasons_df = (
        problems_df.where("is_dropped")
        .groupBy("row_ord", "snapshot_date")
        .agg(sort_array(collect_set("problem")).alias("problems"))
    )
    quarantined_df = raw_df.join(drop_reasons_df, ["row_ord", "snapshot_date"])
    quarantined_count = overwrite(
        quarantined_df, project.report("quarantined_quality_rows")
    ).count()
    retained_count = conform_quality(mapped_df).count()
    total_count = raw_df.count()
    if retained_count + quarantined_count != total_count:
        raise StakelineError(
            f"{retained_count:,} kept and {quarantined_count:,} quarantined rows do not add up to {total_count:,}. "
            "Is row_ord unique within each snapshot?"
        )
    return problems_df
