SELECT report_id, e.asset, CAST(e.request_count AS BIGINT) AS request_count
FROM (SELECT report_id, unnest(asset_access_count) AS e FROM usage_report_prior)
