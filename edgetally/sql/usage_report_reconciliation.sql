, entries AS (
    SELECT TRY_CAST(report_id AS DATE) AS day, unnest(asset_access_count) AS entry
    FROM usage_report_prior WHERE regexp_full_match(report_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
reported AS (
    SELECT day, entry.asset AS asset, CAST(sum(coalesce(entry.request_count, 0)) AS BIGINT) AS reported
    FROM entries WHERE day IS NOT NULL AND entry.asset IS NOT NULL GROUP BY ALL
),
counted AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, served_path AS asset, count(*) AS n FROM successes GROUP BY ALL)
SELECT r.day, r.asset, r.reported, CAST(coalesce(c.n, 0) AS BIGINT) AS recounted
FROM reported r LEFT JOIN counted c ON c.day = r.day AND c.asset = r.asset
WHERE r.reported <> coalesce(c.n, 0)
