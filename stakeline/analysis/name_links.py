"""Evaluate name-based linkage of agencies to enrollments against the ID-based bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from stakeline.functions.text import name_key
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.linkage import ROSTER
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup

_NAME_JOIN_KEY = ["snapshot_date", "name"]


def name_link_audit(ratings: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute the precision and recall of joining on normalized names, per snapshot date.

    ``id_links`` counts rated agency-enrollment pairs matched by certification number,
    ``name_links`` by name, and ``shared_links`` by both. Name matches are counted by multiplying
    agency and enrollment counts per name, which avoids a join explosion on common names.
    """
    agencies = materialize(
        ratings.select(*AGENCY_DATE, name_key("provider_name").alias("name")),
        "agency-names",
    )
    enrollment_names = materialize(
        enrollments.dropna(subset="enrollment_id")
        .select(*ROSTER, "ccn", name_key("organization_name").alias("name"))
        .distinct(),
        "enrollment-names",
    )
    legal_names = enrollment_names.select(*ROSTER, "name").dropna().distinct()
    name_link_counts = (
        agencies.groupBy(*_NAME_JOIN_KEY)
        .agg(count("*").alias("agencies"))
        .join(legal_names.groupBy(*_NAME_JOIN_KEY).count(), _NAME_JOIN_KEY)
        .groupBy("snapshot_date")
        .agg(F.sum(col("agencies") * col("count")).alias("name_links"))
    )
    links = join_lookup(
        enrollment_names.select(*ROSTER, "ccn").distinct(), agencies, AGENCY_DATE
    )
    id_link_counts = (
        join_lookup(
            links,
            legal_names.withColumn("is_shared", lit(True)),
            [*ROSTER, "name"],
            "left",
        )
        .groupBy("snapshot_date")
        .agg(count("*").alias("id_links"), count("is_shared").alias("shared_links"))
    )
    return (
        id_link_counts.join(name_link_counts, "snapshot_date", "full")
        .fillna(0)
        .select(
            "snapshot_date",
            "id_links",
            "name_links",
            "shared_links",
            try_divide("shared_links", "name_links").alias("precision"),
            try_divide("shared_links", "id_links").alias("recall"),
        )
    )
