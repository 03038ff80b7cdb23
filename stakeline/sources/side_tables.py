"""A project's auxiliary (non-panel) input tables, which may be imported, pulled, or both."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stakeline.errors import SchemaDriftError
from stakeline.home_health import AUXILIARY_FIELDS, AUXILIARY_SOURCES
from stakeline.operators.headers import bind_fields, union_snapshots
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.store import SnapshotStore
from stakeline.sources.tables import SCHEMAS
from stakeline.sources.vocabulary import Vocabulary

log = logging.getLogger(__name__)

SIDE_TABLES = ("measure_periods", "performance_scores", "owner_reviews")


def read_side_table_snapshots(
    store: SnapshotStore, table: str, vocabulary: Vocabulary
) -> DataFrame | None:
    """Return a table's source snapshots cast to the table's schema, or None if there are none.

    Snapshots missing a required field are skipped with a warning. A score's pull date is used as
    its publication date.
    """
    snapshots = (
        store.snapshots(AUXILIARY_SOURCES[table]) if table in AUXILIARY_SOURCES else []
    )
    if not snapshots:
        return None
    fields = vocabulary.extend(AUXILIARY_FIELDS)[table]
    valid_snapshots = []
    for snapshot in snapshots:
        try:
            columns = bind_fields(snapshot.columns, fields).values()
            valid_snapshots.append(
                replace(snapshot, columns=tuple(sorted(set(columns))))
            )
        except SchemaDriftError as error:
            log.warning("%s of %s is not used. %s", *snapshot.key, error)
    if not valid_snapshots:
        return create_small_dataframe(store.spark, [], SCHEMAS[table])
    df = union_snapshots(store.read(valid_snapshots), fields)
    df = df.withColumns(
        {"score_id": col("row_ord"), "published_on": col("snapshot_date")}
    )
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(*(col(column.name).try_cast(column.dataType) for column in schema))
