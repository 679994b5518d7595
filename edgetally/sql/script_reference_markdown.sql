SELECT CAST(row_number AS INTEGER) AS row_number, text FROM (
    SELECT 1 AS row_number, '| Repository | File Path | Line Number | Line | Asset Name |' AS text
    WHERE EXISTS (SELECT 1 FROM script_refs)
    UNION ALL
    SELECT 2, '| --- | --- | --- | --- | --- |' WHERE EXISTS (SELECT 1 FROM script_refs)
    UNION ALL
    SELECT row_number() OVER (ORDER BY repository, filepath, linenumber) + 2,
           '| ' || repository || ' | ' || filepath || ' | ' || linenumber || ' | ' || line || ' | ' || name || ' |'
    FROM script_refs
)
