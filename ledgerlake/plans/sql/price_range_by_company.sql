-- Per stock over all history: days and mean, min and max close, rounded to 2 places.
WITH b AS (
    SELECT ticker, fetched_at, ingest_seq,
           CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN lower(close::VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close
    FROM price_bars
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, ingest_seq ASC) AS rn
    FROM b WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), stocks AS (
    SELECT * FROM cur WHERE rn = 1
      AND ticker NOT IN (SELECT code FROM instrument_catalog WHERE catalog IN ('future', 'bond_fund', 'treasury_index'))
)
SELECT ticker, count(*)::BIGINT AS days, round(avg(close), 2) AS avg_price, round(min(close), 2) AS min_price,
       round(max(close), 2) AS max_price
FROM stocks GROUP BY ticker
