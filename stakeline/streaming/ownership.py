"""Incrementally update each agency's ownership measures as roster rows arrive."""

import datetime as dt

from pyspark.sql import DataFrame

from stakeline.home_health import OWNERS
from stakeline.operators import linkage
from stakeline.operators.calendars import AGENCY_DATE, list_dates
from stakeline.operators.conform import conform_owners
from stakeline.operators.linkage import ROSTER
from stakeline.plans.project import Project
from stakeline.runtime.scratch import materialize, temporary_tables
from stakeline.runtime.skew import join_lookup
from stakeline.streaming.job import StreamingJob


class OwnershipFeatures(StreamingJob):
    """Maintains ownership measures per agency and roster date.

    Rows are linked through a static set of conformed enrollments, read from the project's store by
    default. Totals are stored per enrollment and owner, so an owner whose rows span several
    batches is counted once, and a roster shared by several agencies is stored once.
    """

    name = "ownership_features"
    inputs = ("owner_snapshots",)
    flags_owners = True

    def __init__(self, project: Project, enrollments: DataFrame | None = None):
        super().__init__(project)
        if enrollments is None:
            enrollments = project.history().enrollments()
        self.enrollments = enrollments
        self.bridge_dates = list_dates(enrollments)
        self.owners = self.own_table("owner_totals", [*ROSTER, "owner_id"])
        self.table = self.own_table("ownership_features", AGENCY_DATE)

    def stream(self) -> DataFrame:
        return self.landed_sources(OWNERS).drop("row_ord", "loaded_at", "source_key")

    @temporary_tables()
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rosters = conform_owners(batch, self.vocabulary.financial_phrases)
        rosters = rosters.dropna(subset="enrollment_id")
        changed_keys = materialize(
            rosters.select(*ROSTER).distinct(), "amended-rosters"
        )
        dates = list_dates(changed_keys)
        date_pairs = linkage.pair_dates(dates, self.bridge_dates)
        self._merge_owner_totals(rosters, changed_keys, batch_id, dates)

        links = linkage.paired_enrollments(self.enrollments, date_pairs).select(
            *ROSTER, "ccn"
        )
        owners = self.owners.written_by(batch_id)
        affected_agencies = (
            join_lookup(links, changed_keys, ROSTER, "left_semi")
            .select(*AGENCY_DATE)
            .distinct()
        )
        affected_links = materialize(
            join_lookup(links, affected_agencies, AGENCY_DATE, "left_semi"),
            "touched-links",
        )
        # Materialize the keys so Spark knows their size and, if small, avoids shuffling the table.
        unchanged_keys = (
            join_lookup(affected_links, changed_keys, ROSTER, "left_anti")
            .select(*ROSTER)
            .distinct()
        )
        owners = owners.unionByName(
            self.owners.read(materialize(unchanged_keys, "other-rosters"), dates)
        )
        self.table.upsert(linkage.agency_ownership(owners, affected_links), batch_id)

    def _merge_owner_totals(
        self,
        rosters: DataFrame,
        changed_keys: DataFrame,
        batch_id: int,
        dates: list[dt.date],
    ) -> None:
        """Upsert each changed roster in full, so it can be read back without merging versions."""
        totals = linkage.as_owner_totals(rosters).select(
            *self.owners.keys, "financial_rows", "pct"
        )
        if self.owners.versions():
            totals = totals.unionByName(self.owners.read(changed_keys, dates))
        self.owners.upsert(linkage.merge_owner_totals(totals, ROSTER), batch_id)
