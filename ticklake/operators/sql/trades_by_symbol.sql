-- Stored trades of the example symbol over all days.
SELECT trade_id, trade_partition, exchange, symbol, side, price, quantity, notional_value, timestamp
FROM market_trades
WHERE symbol = 'BTC-USD'
