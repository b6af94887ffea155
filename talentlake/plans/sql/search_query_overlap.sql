WITH listed AS (
    SELECT crawl_id, query, area, UNNEST(items) AS item FROM search_pages
),
found AS (
    SELECT DISTINCT crawl_id, query, area, item.id AS id FROM listed WHERE item.id IS NOT NULL
),
sizes AS (
    SELECT crawl_id, query, area, COUNT(*) AS n FROM found GROUP BY crawl_id, query, area
),
shared AS (
    SELECT a.crawl_id, a.query AS query_a, a.area AS area_a, b.query AS query_b, b.area AS area_b,
           COUNT(*) AS shared
    FROM found a
    JOIN found b
      ON a.crawl_id = b.crawl_id AND a.id = b.id
     AND (a.query < b.query OR (a.query = b.query AND a.area < b.area))
    GROUP BY a.crawl_id, a.query, a.area, b.query, b.area
)
SELECT s.crawl_id, s.query_a, s.area_a, s.query_b, s.area_b,
       sa.n AS found_a, sb.n AS found_b, s.shared,
       s.shared::DOUBLE / (sa.n + sb.n - s.shared) AS jaccard
FROM shared s
JOIN sizes sa ON sa.crawl_id = s.crawl_id AND sa.query = s.query_a AND sa.area = s.area_a
JOIN sizes sb ON sb.crawl_id = s.crawl_id AND sb.query = s.query_b AND sb.area = s.area_b
