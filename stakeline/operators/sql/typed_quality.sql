-- Every raw quality row with a clean key and parsed ratings.
SELECT row_ord, ccn, snapshot_date, provider_name, state, care.number AS quality_star,
       survey.number AS survey_star, type_of_ownership AS declared_ownership_type
FROM quality_snapshots
LEFT JOIN identifier_spellings ON raw_ccn = cms_certification_number_ccn
LEFT JOIN number_spellings care ON care.raw_value = quality_of_patient_care_star_rating
LEFT JOIN number_spellings survey ON survey.raw_value = hhcahps_survey_summary_star_rating
