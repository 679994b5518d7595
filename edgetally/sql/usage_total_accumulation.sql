, batches AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', file_modified)) AS batch, request_type, asset, ts, status_code
    FROM annotated WHERE reason IS NULL AND status_code < 400
),
entries AS (
    SELECT CASE WHEN starts_with(asset, 'site/') THEN substr(asset, 6) ELSE asset END AS asset, 1 AS n FROM batches
),
carried AS (
    SELECT asset, n FROM entries WHERE asset IN (SELECT asset FROM keys)
    UNION ALL SELECT asset, 0 FROM keys
    UNION ALL
    SELECT e.asset, coalesce(e.request_count, 0)
    FROM (SELECT unnest(asset_access_count) AS e FROM usage_report_prior WHERE report_id = 'total')
    WHERE e.asset IS NOT NULL
),
summed AS (SELECT asset, CAST(sum(n) AS BIGINT) AS request_count FROM carried GROUP BY asset)
SELECT *, CAST(row_number() OVER (ORDER BY request_count DESC, asset ASC) AS INTEGER) AS position FROM summed
