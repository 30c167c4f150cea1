WITH target AS {{query:fact_event@before:20250210}},
batch AS (
  SELECT * FROM {{query:fact_event}}
  WHERE event_date_dt BETWEEN DATE '2025-02-01' AND DATE '2025-02-09'
)
SELECT * FROM target
WHERE event_date_dt IS NULL OR event_date_dt NOT IN (SELECT DISTINCT event_date_dt FROM batch)
UNION ALL
SELECT * FROM batch
