-- The headers under which each field of each panel source may come, most trusted first.
SELECT unnest(sources) AS source_key, field_name, is_required, aliases
FROM (VALUES
    (['hha_quality', 'hha_enrollments'], 'ccn', true,
     ['ccn', 'cms_certification_number_ccn', 'cms_certification_number', 'prvdr_num',
      'provider_number', 'federal_provider_number']),
    (['hha_quality'], 'quality_star', true,
     ['quality_of_patient_care_star_rating', 'quality_of_patient_care_star_rating_1',
      'star_rating']),
    (['hha_quality'], 'survey_star', false,
     ['hhcahps_survey_summary_star_rating', 'survey_summary_star_rating']),
    (['hha_quality'], 'declared_ownership_type', false, ['type_of_ownership', 'ownership_type']),
    (['hha_quality'], 'provider_name', false, ['provider_name']),
    (['hha_quality'], 'state', false, ['state']),
    (['hha_owners', 'hha_enrollments'], 'enrollment_id', true,
     ['enrollment_id', 'enrlmt_id', 'enrollmentid']),
    (['hha_owners'], 'owner_type', false,
     ['type_owner', 'owner_type', 'role_text_owner', 'role_code_owner']),
    (['hha_owners'], 'owner_id', false,
     ['associate_id_owner', 'associate_id', 'owner_associate_id']),
    (['hha_owners'], 'pct', false, ['percentage_ownership', 'percent_ownership', 'pct_ownership'])
) fields(sources, field_name, is_required, aliases)
