SELECT k.asset,
       (SELECT max(ts) FROM known x WHERE x.served_path = k.asset AND x.ts < TIMESTAMPTZ '2025-09-01 00:00:00+00') AS last_served
FROM keys k
WHERE NOT EXISTS (
    SELECT 1 FROM known x WHERE x.served_path = k.asset
      AND x.ts >= TIMESTAMPTZ '2025-08-02 00:00:00+00' AND x.ts < TIMESTAMPTZ '2025-09-01 00:00:00+00')
