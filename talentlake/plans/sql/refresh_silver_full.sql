-- include: silver
SELECT * FROM silver ORDER BY vacancy_id
