-- One current bar per (ticker, date): newest fetch wins, ties to the lowest arrival number.
WITH b AS (
    SELECT ticker, fetched_at, ingest_seq,
           CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN lower(open::VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(high::VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(low::VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(close::VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close,
           CASE WHEN lower(adj_close::VARCHAR) LIKE '%nan' THEN NULL ELSE adj_close END AS adj_close,
           volume
    FROM price_bars
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ingest_seq ASC) AS rn
    FROM b
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)
SELECT ticker, date, open, high, low, close, adj_close, volume,
       CASE WHEN open IS NOT NULL AND open <> 0 THEN close - open END AS price_change,
       CASE WHEN open IS NOT NULL AND open <> 0 THEN round((close - open) / open * 100, 4) END AS price_change_percent
FROM ranked WHERE rn = 1
