-- Each symbol's 50 newest predictions, newest first.
SELECT symbol, rank, predicted_at, current_price, predicted_price, predicted_in_minutes, exchange, timestamp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY CASE
    WHEN regexp_full_match(predicted_at, '[0-9]{13}') THEN make_timestamp(CAST(predicted_at AS BIGINT) * 1000)
    WHEN regexp_full_match(predicted_at, '[0-9]{10}') THEN make_timestamp(CAST(predicted_at AS BIGINT) * 1000000)
    WHEN regexp_full_match(predicted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(timezone('UTC', TRY_CAST(
        substr(predicted_at, 1, 19)
        || CASE WHEN regexp_matches(predicted_at, '\.[0-9]') THEN '.' || substr(regexp_extract(predicted_at, '\.([0-9]+)', 1), 1, 6) ELSE '' END
        || coalesce(nullif(regexp_extract(predicted_at, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), ''), 'Z')
        AS TIMESTAMPTZ)) AS TIMESTAMP)
  END DESC NULLS LAST, predicted_at DESC) AS INTEGER) AS rank
  FROM price_predictions) WHERE rank <= 50
