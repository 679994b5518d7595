SELECT * FROM (
    SELECT log_file, max(file_modified) AS delivered,
           max(ts) FILTER (WHERE reason IS NULL) AS latest_request,
           CAST(floor((epoch_us(max(file_modified)) - epoch_us(max(ts) FILTER (WHERE reason IS NULL))) / 1000000) AS BIGINT) AS delay_seconds
    FROM annotated GROUP BY log_file
) WHERE latest_request IS NOT NULL AND delay_seconds > 86400
