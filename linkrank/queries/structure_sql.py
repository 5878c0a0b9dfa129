"""DuckDB SQL equivalents of the `linkrank.queries.structure` queries with no unbounded loop."""

from linkrank.queries.inputs_sql import CRAWL

RECIPROCAL_LINKS = """
WITH first_seen AS (SELECT src_id, dst_id, min(seen_at) AS since FROM page_links GROUP BY ALL)
SELECT a.src_id AS page_a, a.dst_id AS page_b,
    if(a.since IS NULL OR b.since IS NULL, NULL, greatest(a.since, b.since)) AS mutual_since
FROM first_seen AS a JOIN first_seen AS b ON a.src_id = b.dst_id AND a.dst_id = b.src_id
WHERE a.src_id < a.dst_id"""

CO_CITED_PAGES = f"""
WITH {CRAWL},
cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM edges WHERE src <> dst)
SELECT a.dst AS page_a, b.dst AS page_b, count(*) AS n_shared,
    count(*) / sqrt(a.n * b.n) AS similarity
FROM cited AS a JOIN cited AS b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.n, b.n HAVING count(*) >= 3"""

SIMILAR_LINK_PAGES = f"""
WITH {CRAWL},
lists AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM edges QUALIFY n >= 10)
SELECT a.src AS page_a, b.src AS page_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM lists AS a JOIN lists AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n HAVING similarity >= 0.8"""

PAGE_TRIANGLES = f"""
WITH {CRAWL},
pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM edges WHERE src <> dst),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS page_id
    FROM pairs AS a JOIN pairs AS b ON b.low = a.high
    JOIN pairs AS c ON c.low = a.low AND c.high = b.high),
pages AS (
    SELECT page_id, count(*) AS n FROM (SELECT unnest([low, high]) AS page_id FROM pairs)
    GROUP BY page_id)
SELECT page_id, n AS n_neighbours, count(corners.page_id) AS n_triangles,
    if(n > 1, n_triangles / (n * (n - 1) / 2), 0) AS clustering
FROM pages LEFT JOIN corners USING (page_id) GROUP BY page_id, n"""
