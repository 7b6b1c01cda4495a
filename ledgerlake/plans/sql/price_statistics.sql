-- Per stock over 2024-12-01 .. 2024-12-31: levels, total return, population volatility of daily returns.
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
, win AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
    FROM stocks WHERE date BETWEEN DATE '2024-12-31' - INTERVAL 30 DAY AND DATE '2024-12-31'
), agg AS (
    SELECT ticker, count(*) AS trading_days, avg(close) AS avg_price, min(close) AS min_price, max(close) AS max_price,
           arg_max(close, date) AS last_price, arg_min(close, date) AS first_price,
           stddev_pop(CASE WHEN prev <> 0 THEN (close / prev - 1) * 100 END) AS vol, avg(volume) AS avg_volume
    FROM win GROUP BY ticker
)
SELECT ticker, trading_days::BIGINT AS trading_days, round(avg_price, 2) AS avg_price, round(min_price, 2) AS min_price,
       round(max_price, 2) AS max_price, round(last_price, 2) AS current_price,
       CASE WHEN first_price = 0 THEN 0.0 ELSE round((last_price - first_price) / first_price * 100, 2) END AS total_return_percent,
       round(coalesce(vol, 0.0), 2) AS volatility_percent, trunc(avg_volume)::BIGINT AS average_volume
FROM agg
