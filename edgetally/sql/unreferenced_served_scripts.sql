SELECT asset, request_count FROM totals
WHERE suffix(asset, '.js') AND request_count > 0
  AND string_split(asset, '/')[-1] NOT IN (SELECT name FROM script_refs)
