-- Every stored trade item as stored.
SELECT trade_id, trade_partition, exchange, symbol, side, price, quantity, notional_value, timestamp
FROM market_trades
