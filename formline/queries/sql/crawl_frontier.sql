WITH numbered AS (
    SELECT circuit, crawl_year, unnest(range(8640))::INT AS n FROM (SELECT DISTINCT circuit, crawl_year FROM race_pages)
), candidates AS (
    SELECT
        circuit, crawl_year,
        n // 864 + 1 AS track_no, n // 144 % 6 + 1 AS meeting_no, n // 12 % 12 + 1 AS day_no, n % 12 + 1 AS race_no,
        circuit * 1000000000000 + crawl_year::BIGINT * 100000000 + track_no * 1000000 + meeting_no * 10000
            + day_no * 100 + race_no AS race_id
    FROM numbered
)
SELECT
    circuit, crawl_year, race_id, track_no, meeting_no, day_no, race_no,
    (SELECT count(DISTINCT fetch_id) FROM race_pages WHERE race_pages.race_id = candidates.race_id) AS attempts
FROM candidates
WHERE race_id NOT IN (SELECT race_id FROM race_pages WHERE http_status IN (200, 404))
