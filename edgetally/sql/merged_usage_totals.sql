SELECT asset, request_count,
       CAST(row_number() OVER (ORDER BY request_count DESC, asset ASC) AS INTEGER) AS position
FROM (
    SELECT asset, CAST(sum(request_count) AS BIGINT) AS request_count FROM (
        SELECT asset, request_count FROM totals
        UNION ALL
        SELECT e.asset, coalesce(e.request_count, 0)
        FROM (SELECT unnest(asset_access_count) AS e FROM usage_report_prior WHERE report_id = 'total')
    ) GROUP BY asset
)
