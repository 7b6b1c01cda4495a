-- Per stock: mean absolute intraday percent change (2 places) and number of days.
WITH b AS (
    SELECT ticker, fetched_at, ingest_seq,
           CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN lower(open::VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(close::VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close
    FROM price_bars
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ingest_seq ASC) AS rn
    FROM b WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), stocks AS (
    SELECT *, CASE WHEN open IS NOT NULL AND open <> 0 THEN round((close - open) / open * 100, 4) END AS pct
    FROM cur WHERE rn = 1
      AND ticker NOT IN (SELECT code FROM instrument_catalog WHERE catalog IN ('future', 'bond_fund', 'treasury_index'))
)
SELECT ticker, round(avg(abs(pct)), 2) AS avg_abs_change, count(*)::BIGINT AS days
FROM stocks GROUP BY ticker
