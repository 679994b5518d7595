, recorded AS (
    SELECT ts FROM timed WHERE has_quote AND open_at > 0 AND close_at > open_at AND ts IS NOT NULL
    UNION
    SELECT ts FROM history
),
neighbours AS (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM recorded)
SELECT gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM neighbours WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
