-- Stored trades of the example symbol and day, ranked by trade id.
SELECT CAST(row_number() OVER (ORDER BY trade_id) AS INTEGER) AS rank,
       trade_id, trade_partition, exchange, symbol, side, price, quantity, notional_value, timestamp
FROM market_trades
WHERE trade_partition = 'BTC-USD#2025-06-10'
