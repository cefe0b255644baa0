-- Per symbol and UTC day statistics of the stored trades; sums exact on the decimal texts,
-- the mean rounded half-up with integer arithmetic.
WITH items AS (
  SELECT symbol, side, CAST(CASE
    WHEN regexp_full_match(timestamp, '[0-9]{13}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000)
    WHEN regexp_full_match(timestamp, '[0-9]{10}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000)
    WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(timezone('UTC', TRY_CAST(
        substr(timestamp, 1, 19)
        || CASE WHEN regexp_matches(timestamp, '\.[0-9]') THEN '.' || substr(regexp_extract(timestamp, '\.([0-9]+)', 1), 1, 6) ELSE '' END
        || coalesce(nullif(regexp_extract(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), ''), 'Z')
        AS TIMESTAMPTZ)) AS TIMESTAMP)
  END AS DATE) AS trade_date,
         CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) AS price,
         CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS p,
         CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS q,
         CAST(regexp_replace(notional_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS n
  FROM market_trades
  WHERE symbol IS NOT NULL AND regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND regexp_full_match(notional_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
), g AS (
  SELECT symbol, trade_date, count(*) AS trade_count, sum(p) AS ps, max(price) AS high_price, min(price) AS low_price,
         sum(q) AS qs, sum(n) AS ns,
         count(*) FILTER (WHERE lower(side) = 'buy') AS buy_count,
         count(*) FILTER (WHERE lower(side) = 'sell') AS sell_count
  FROM items WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, trade_count,
       CAST(sign(ps) * ((abs(CAST(replace(CAST(ps AS VARCHAR), '.', '') AS HUGEINT)) * 2 + trade_count * 100000000000000)
            // (2 * trade_count * 100000000000000)) AS DOUBLE) / 10000 AS avg_price,
       high_price, low_price,
       CAST(round(qs, 4) AS DOUBLE) AS total_volume, CAST(round(ns, 2) AS DOUBLE) AS total_notional,
       buy_count, sell_count
FROM g
