-- Daily crypto prices from market-chart payloads: newest response wins, earliest priced quote of the day.
WITH charts AS (
    SELECT payload_id, fetched_at, upper(request_key) AS symbol,
           json_transform(payload, '{"prices": "DOUBLE[][]", "market_caps": "DOUBLE[][]", "total_volumes": "DOUBLE[][]"}') AS c
    FROM vendor_payloads
    WHERE endpoint = 'market_chart' AND http_status = 200 AND json_valid(payload)
), ok AS (
    SELECT * FROM charts
    WHERE c.prices IS NOT NULL AND c.market_caps IS NOT NULL AND c.total_volumes IS NOT NULL
      AND len(c.prices) = len(c.market_caps) AND len(c.prices) = len(c.total_volumes)
), quotes AS (
    SELECT payload_id, fetched_at, symbol, i AS pos,
           c.prices[i][1] AS ms, c.prices[i][2] AS price, c.market_caps[i][2] AS market_cap,
           c.total_volumes[i][2] AS volume
    FROM ok, range(1, len(c.prices) + 1) AS r(i)
), priced AS (
    SELECT *, trunc(ms)::BIGINT AS ms_whole,
           DATE '1970-01-01' + floor(ms / 86400000)::INTEGER AS date
    FROM quotes WHERE price IS NOT NULL AND ms IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY fetched_at DESC, payload_id DESC, ms_whole ASC, pos ASC) AS rn
    FROM priced
), crypto AS (
    SELECT symbol, date, make_timestamp(ms_whole * 1000) AS quoted_at, price,
           CASE WHEN market_cap BETWEEN -9.2e18 AND 9.2e18 THEN trunc(market_cap)::BIGINT END AS market_cap,
           CASE WHEN volume BETWEEN -9.2e18 AND 9.2e18 THEN trunc(volume)::BIGINT END AS trading_volume
    FROM ranked WHERE rn = 1
)
SELECT symbol, date, quoted_at, price, market_cap, trading_volume FROM crypto
