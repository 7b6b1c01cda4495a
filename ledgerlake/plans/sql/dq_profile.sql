-- Missing values (NULL or NaN) per column of the landed bars, with totals and the valid date range.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(bar_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(bar_date, '%Y-%m-%d')::DATE END AS d
    FROM price_bars
), t AS (
    SELECT count(*)::BIGINT AS row_count, min(d) AS min_date, max(d) AS max_date FROM d
), n AS (
    SELECT 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS null_count FROM price_bars
    UNION ALL SELECT 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM price_bars
    UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_bars
    UNION ALL SELECT 'bar_date', count(*) FILTER (WHERE bar_date IS NULL) FROM price_bars
    UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL OR lower(open::VARCHAR) LIKE '%nan') FROM price_bars
    UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR lower(high::VARCHAR) LIKE '%nan') FROM price_bars
    UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR lower(low::VARCHAR) LIKE '%nan') FROM price_bars
    UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR lower(close::VARCHAR) LIKE '%nan') FROM price_bars
    UNION ALL SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL OR lower(adj_close::VARCHAR) LIKE '%nan') FROM price_bars
    UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM price_bars
)
SELECT n.column_name, n.null_count::BIGINT AS null_count, t.row_count, 10 AS column_count, t.min_date, t.max_date
FROM n, t
