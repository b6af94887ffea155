-- Silver of a full refresh: newest version per id by batch instant (ties: active first, then
-- any one), active only, 21 columns.
bronze_ts AS (
    SELECT *, TRY_CAST(fetched_at AS TIMESTAMPTZ) AS _ts FROM bronze_vacancies
),
latest AS (
    SELECT * FROM bronze_ts
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY _ts DESC NULLS LAST, (archived IS NOT DISTINCT FROM false) DESC
    ) = 1
),
flat AS (
    SELECT
        id AS vacancy_id,
        name AS title,
        CASE WHEN json_valid(employer) THEN json_extract_string(employer, '$.name') END AS employer_name,
        CASE WHEN json_valid(employer) THEN json_extract_string(employer, '$.url') END AS employer_url,
        TRY_CAST(round(TRY_CAST(CASE WHEN json_valid(salary) THEN json_extract_string(salary, '$.from') END AS DECIMAL(38, 18)), 0) AS INTEGER) AS salary_from,
        TRY_CAST(round(TRY_CAST(CASE WHEN json_valid(salary) THEN json_extract_string(salary, '$.to') END AS DECIMAL(38, 18)), 0) AS INTEGER) AS salary_to,
        CASE WHEN json_valid(salary) THEN json_extract_string(salary, '$.currency') END AS currency,
        CASE WHEN json_valid(salary) AND json_type(salary, '$.gross') = 'BOOLEAN'
             THEN CAST(json_extract(salary, '$.gross') AS BOOLEAN) END AS salary_is_gross,
        CASE WHEN json_valid(experience) THEN json_extract_string(experience, '$.id') END AS experience_id,
        CASE WHEN json_valid(experience) THEN json_extract_string(experience, '$.name') END AS experience_name,
        CASE WHEN json_valid(employment_form) THEN json_extract_string(employment_form, '$.id') END AS employment_id,
        CASE WHEN json_valid(employment_form) THEN json_extract_string(employment_form, '$.name') END AS employment_name,
        CASE WHEN json_valid(area) THEN json_extract_string(area, '$.name') END AS area_name,
        CASE WHEN json_valid(area) THEN json_extract_string(area, '$.id') END AS area_id,
        key_skills,
        description,
        published_at,
        fetched_at,
        _query,
        alternate_url AS vacancy_url,
        archived
    FROM latest
),
silver AS (
    SELECT * FROM flat WHERE archived = false
)
