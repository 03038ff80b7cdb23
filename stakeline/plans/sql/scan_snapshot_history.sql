SELECT row_ord, snapshot_date, cms_certification_number_ccn AS ccn, provider_name, state,
       quality_of_patient_care_star_rating AS quality_star,
       hhcahps_survey_summary_star_rating AS survey_star,
       type_of_ownership AS declared_ownership_type
FROM quality_snapshots
