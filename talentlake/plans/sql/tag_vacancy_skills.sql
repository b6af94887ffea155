-- include: silver, tags
SELECT vacancy_id, skills FROM tags ORDER BY vacancy_id
