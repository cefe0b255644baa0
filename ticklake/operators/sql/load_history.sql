-- Stored trades typed as history; items with a missing field or bad number skipped.
SELECT trade_id, symbol, exchange, side, price, quantity, notional_value, timestamp FROM (
  SELECT trade_id, symbol, exchange, side, CASE WHEN regexp_full_match(price, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(quantity, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity,
         CASE WHEN regexp_full_match(notional_value, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*')
         THEN CAST(regexp_replace(notional_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS notional_value, timestamp
  FROM market_trades)
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL AND notional_value IS NOT NULL
