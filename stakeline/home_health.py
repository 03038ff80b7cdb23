"""The home health vocabulary: source names, header aliases and keyword lists.

Operators use these as defaults. To handle a renamed column or use a different keyword list, pass
your own values or a vocabulary file instead of editing this module.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A logical field and its snake-case header aliases, in priority order.

    A release with none of the aliases is invalid if the field is ``required``. Otherwise the field
    is null for that release, or unique per row if ``distinct_when_absent`` is set.
    """

    name: str
    aliases: tuple[str, ...]
    required: bool = False
    distinct_when_absent: bool = False


QUALITY = "hha_quality"
OWNERS = "hha_owners"
ENROLLMENTS = "hha_enrollments"
PANEL_SOURCES = (QUALITY, OWNERS, ENROLLMENTS)

PDC = "pdc"
DCAT = "dcat"
PORTALS = (PDC, DCAT)

RATINGS = ("quality_star", "survey_star")
LOWEST_STAR = 1.0
HIGHEST_STAR = 5.0

# Role code for a direct ownership stake in the owner roster.
DIRECT_STAKE_ROLE = "10"

# Owner type keywords that identify a financial rather than an operating owner.
FINANCIAL_PHRASES = (
    "investment firm",
    "private equity",
    "holding company",
    "bank or financial",
    "real estate investment",
    "management services",
)

# Header aliases that the publisher has used for each field.
CCN = Field(
    "ccn",
    (
        "ccn",
        "cms_certification_number_ccn",
        "cms_certification_number",
        "prvdr_num",
        "provider_number",
        "federal_provider_number",
    ),
    required=True,
)
ENROLLMENT_ID = Field(
    "enrollment_id", ("enrollment_id", "enrlmt_id", "enrollmentid"), required=True
)
PANEL_FIELDS = {
    QUALITY: (
        CCN,
        Field("provider_name", ("provider_name",)),
        Field("state", ("state",)),
        Field(
            "quality_star",
            (
                "quality_of_patient_care_star_rating",
                "quality_of_patient_care_star_rating_1",
                "star_rating",
            ),
            required=True,
        ),
        Field(
            "survey_star",
            ("hhcahps_survey_summary_star_rating", "survey_summary_star_rating"),
        ),
        Field("declared_ownership_type", ("type_of_ownership", "ownership_type")),
    ),
    OWNERS: (
        ENROLLMENT_ID,
        Field(
            "owner_id",
            ("associate_id_owner", "associate_id", "owner_associate_id"),
            distinct_when_absent=True,
        ),
        Field(
            "owner_type",
            ("type_owner", "owner_type", "role_text_owner", "role_code_owner"),
        ),
        Field("pct", ("percentage_ownership", "percent_ownership", "pct_ownership")),
    ),
    ENROLLMENTS: (ENROLLMENT_ID, CCN),
}

# Panel fields, followed by fields used only by the owner analyses.
ALL_FIELDS = {
    QUALITY: PANEL_FIELDS[QUALITY],
    OWNERS: (
        *PANEL_FIELDS[OWNERS],
        Field("owner_name", ("owner_name",)),
        Field("role_code", ("role_code_owner",)),
        Field("association_date", ("association_date_owner",)),
    ),
    ENROLLMENTS: (
        *PANEL_FIELDS[ENROLLMENTS],
        Field("company_id", ("associate_id",)),
        Field("organization_name", ("organization_name", "legal_business_name")),
    ),
}

# Ingested sources that the panel does not require, keyed by the input table they are appended to.
AUXILIARY_SOURCES = {
    "measure_periods": "hha_measure_dates",
    "performance_scores": "hha_scores",
}
AUXILIARY_FIELDS = {
    "measure_periods": (
        Field("measure_code", ("measure_code",), required=True),
        Field("measure_name", ("measure_name",)),
        Field(
            "period_start", ("period_start", "start_date", "from_date"), required=True
        ),
        Field("period_end", ("period_end", "end_date", "through_date"), required=True),
    ),
    "performance_scores": (
        CCN,
        Field("performance_year", ("performance_year",), required=True),
        Field(
            "total_performance_score", ("total_performance_score", "tps"), required=True
        ),
    ),
}
