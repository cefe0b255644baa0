-- First 1,000 stored trades by parsed event time (unparsed last), then trade id.
SELECT CAST(row_number() OVER (ORDER BY event_time NULLS LAST, trade_id) AS INTEGER) AS rank,
       trade_id, trade_partition, exchange, symbol, side, price, quantity, notional_value, timestamp, event_time
FROM (SELECT *, CASE
    WHEN regexp_full_match(timestamp, '[0-9]{13}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000)
    WHEN regexp_full_match(timestamp, '[0-9]{10}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000)
    WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(timezone('UTC', TRY_CAST(
        substr(timestamp, 1, 19)
        || CASE WHEN regexp_matches(timestamp, '\.[0-9]') THEN '.' || substr(regexp_extract(timestamp, '\.([0-9]+)', 1), 1, 6) ELSE '' END
        || coalesce(nullif(regexp_extract(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), ''), 'Z')
        AS TIMESTAMPTZ)) AS TIMESTAMP)
  END AS event_time FROM market_trades)
ORDER BY event_time NULLS LAST, trade_id LIMIT 1000
