-- Stock rows dated on the latest stored stock date.
WITH b AS (
    SELECT ticker, fetched_at, ingest_seq,
           CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN lower(open::VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(high::VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(low::VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(close::VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close,
           volume
    FROM price_bars
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ingest_seq ASC) AS rn
    FROM b WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), stocks AS (
    SELECT ticker, date, open, high, low, close, volume,
           CASE WHEN open IS NOT NULL AND open <> 0 THEN round((close - open) / open * 100, 4) END AS change_percent
    FROM cur WHERE rn = 1
      AND ticker NOT IN (SELECT code FROM instrument_catalog WHERE catalog IN ('future', 'bond_fund', 'treasury_index'))
)
SELECT ticker AS entity, 'quotehub' AS source, date, close AS value, change_percent
FROM stocks WHERE date = (SELECT max(date) FROM stocks)
