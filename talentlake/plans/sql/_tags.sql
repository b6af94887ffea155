-- Skill tags: structured names, then dictionary hits in the cleaned description, first occurrence kept.
terms AS (
    SELECT min(term_no) AS term_no, lower(skill_name) AS term FROM skill_terms GROUP BY lower(skill_name)
),
clean AS (
    SELECT vacancy_id, lower(regexp_replace(coalesce(description, ''), '<[^>]+>', ' ', 'g')) AS clean_text
    FROM silver
),
hit_rows AS (
    SELECT c.vacancy_id, t.term, t.term_no
    FROM clean c JOIN terms t
      ON CASE WHEN length(t.term) <= 2
              THEN regexp_matches(c.clean_text, '(^|[^\p{L}\p{N}_])' || regexp_escape(t.term) || '($|[^\p{L}\p{N}_])')
              ELSE contains(c.clean_text, t.term) END
),
hits AS (
    SELECT s.vacancy_id,
           coalesce((SELECT list(h.term ORDER BY h.term_no) FROM hit_rows h WHERE h.vacancy_id = s.vacancy_id),
                    []::VARCHAR[]) AS hits
    FROM silver s
),
parsed AS (
    SELECT vacancy_id,
           CASE WHEN json_valid(key_skills) AND json_type(key_skills) = 'ARRAY'
                THEN list_filter(CAST(json_extract(key_skills, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')
           END AS objs
    FROM silver
),
names AS (
    SELECT vacancy_id,
           CASE WHEN objs IS NOT NULL
                 AND coalesce(list_bool_and(list_transform(objs, lambda e: coalesce(json_type(e, '$.name') = 'VARCHAR', false))), true)
                THEN list_transform(objs, lambda e: lower(json_extract_string(e, '$.name')))
                ELSE []::VARCHAR[] END AS names
    FROM parsed
),
combined AS (
    SELECT n.vacancy_id, list_concat(n.names, h.hits) AS all_skills
    FROM names n JOIN hits h USING (vacancy_id)
),
firsts AS (
    SELECT vacancy_id, skill, min(pos) AS pos FROM (
        SELECT vacancy_id, unnest(all_skills) AS skill, generate_subscripts(all_skills, 1) AS pos FROM combined
    ) GROUP BY vacancy_id, skill
),
dedup AS (
    SELECT vacancy_id, list(skill ORDER BY pos) AS skills FROM firsts GROUP BY vacancy_id
),
tags AS (
    SELECT s.vacancy_id, coalesce(d.skills, []::VARCHAR[]) AS skills, s.employer_name, s.experience_name,
           s.employment_id, s.employment_name, s.area_id, s.area_name, s._query, s.published_at,
           s.salary_from, s.salary_to, s.currency
    FROM silver s LEFT JOIN dedup d USING (vacancy_id)
),
flat_skills AS (
    SELECT vacancy_id, unnest(skills) AS skill FROM tags
)
