-- Chronological split of the training table: the earliest 80% train, the rest validate, and
-- training rows whose label row lies at or after the cutoff are dropped.
WITH history AS (
SELECT trade_id, symbol, exchange, side, price, quantity, notional_value, timestamp FROM (
  SELECT trade_id, symbol, exchange, side, CASE WHEN regexp_full_match(price, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(quantity, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
         CASE WHEN regexp_full_match(notional_value, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(notional_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS notional_value, timestamp
  FROM market_trades)
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL AND notional_value IS NOT NULL
), series AS (
  SELECT h.*, CASE
    WHEN regexp_full_match(timestamp, '[0-9]{13}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000)
    WHEN regexp_full_match(timestamp, '[0-9]{10}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000)
    WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(timezone('UTC', TRY_CAST(
        substr(timestamp, 1, 19)
        || CASE WHEN regexp_matches(timestamp, '\.[0-9]') THEN '.' || substr(regexp_extract(timestamp, '\.([0-9]+)', 1), 1, 6) ELSE '' END
        || coalesce(nullif(regexp_extract(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), ''), 'Z')
        AS TIMESTAMPTZ)) AS TIMESTAMP)
  END AS event_time
  FROM history h
), timed AS (
  SELECT * FROM series WHERE event_time IS NOT NULL
), featured AS (
  SELECT *,
    lag(price, 1) OVER w AS price_lag_1,
    lag(price, 3) OVER w AS price_lag_3,
    lag(price, 5) OVER w AS price_lag_5,
    avg(price) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_avg_5,
    avg(price) OVER (w ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS rolling_avg_10,
    sum(quantity) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_vol_5,
    stddev_samp(price) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volatility_5,
    lead(price, 5) OVER w AS label,
    lead(event_time, 5) OVER w AS label_time,
    CASE lower(side) WHEN 'buy' THEN 1.0 WHEN 'sell' THEN -1.0 ELSE 0.0 END AS side_numeric
  FROM timed
  WINDOW w AS (PARTITION BY symbol ORDER BY event_time, trade_id)
), full_rows AS (
  SELECT *,
    CASE WHEN price_lag_1 <> 0 THEN (price - price_lag_1) / price_lag_1 END AS price_change_1,
    CASE WHEN price_lag_3 <> 0 THEN (price - price_lag_3) / price_lag_3 END AS price_change_3
  FROM featured
), complete AS (
  SELECT * FROM full_rows WHERE (price IS NOT NULL AND NOT isnan(price)) AND (quantity IS NOT NULL AND NOT isnan(quantity)) AND (notional_value IS NOT NULL AND NOT isnan(notional_value)) AND (price_lag_1 IS NOT NULL AND NOT isnan(price_lag_1)) AND (price_lag_3 IS NOT NULL AND NOT isnan(price_lag_3)) AND (price_lag_5 IS NOT NULL AND NOT isnan(price_lag_5)) AND (price_change_1 IS NOT NULL AND NOT isnan(price_change_1)) AND (price_change_3 IS NOT NULL AND NOT isnan(price_change_3)) AND (rolling_avg_5 IS NOT NULL AND NOT isnan(rolling_avg_5)) AND (rolling_avg_10 IS NOT NULL AND NOT isnan(rolling_avg_10)) AND (rolling_vol_5 IS NOT NULL AND NOT isnan(rolling_vol_5)) AND (volatility_5 IS NOT NULL AND NOT isnan(volatility_5)) AND (side_numeric IS NOT NULL AND NOT isnan(side_numeric)) AND (label IS NOT NULL AND NOT isnan(label))
), cut AS (
  SELECT event_time AS cutoff FROM (
    SELECT event_time, row_number() OVER (ORDER BY event_time, trade_id) AS k, count(*) OVER () AS n FROM complete
  ) WHERE k = floor(0.8 * n) + 1
)
SELECT trade_id,
       CASE WHEN event_time >= cutoff THEN 'validation'
            WHEN label_time >= cutoff THEN 'dropped'
            ELSE 'train' END AS split,
       cutoff
FROM complete, cut
