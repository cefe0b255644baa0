-- Every stored prediction as stored.
SELECT symbol, predicted_at, current_price, predicted_price, predicted_in_minutes, exchange, timestamp
FROM price_predictions
