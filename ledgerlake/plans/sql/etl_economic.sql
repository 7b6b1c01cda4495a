-- Indicator observations: newest fetch per (code, date), numeric values only, with catalog attributes.
WITH p AS (
    SELECT payload_id, fetched_at, code, unnest(obs) AS o, generate_subscripts(obs, 1) AS pos
    FROM (SELECT payload_id, fetched_at, request_key AS code,
                 from_json(payload, '{"observations": [{"date": "VARCHAR", "value": "VARCHAR"}]}').observations AS obs
          FROM vendor_payloads
          WHERE endpoint = 'series_observations' AND http_status = 200)
), o AS (
    SELECT payload_id, fetched_at, code, pos,
           CASE WHEN regexp_full_match(o.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(o.date, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN regexp_full_match(trim(o.value), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN trim(o.value)::DOUBLE END AS value
    FROM p
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, payload_id DESC, pos ASC) AS rn
    FROM o WHERE value IS NOT NULL AND date IS NOT NULL
      AND code IN (SELECT code FROM instrument_catalog WHERE catalog = 'indicator')
)
SELECT c.code AS indicator_code, c.date, c.value, i.name AS indicator_name,
       coalesce(i.category, 'General') AS category, coalesce(i.unit, 'Number') AS unit,
       coalesce(i.frequency, 'Unknown') AS frequency
FROM cur c JOIN instrument_catalog i ON i.code = c.code AND i.catalog = 'indicator'
WHERE c.rn = 1
