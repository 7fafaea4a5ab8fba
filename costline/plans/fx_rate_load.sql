-- Clean rate table: one row per (date, pair, provider), latest load winning, then the larger rate.
SELECT rate_date, from_currency, to_currency, provider, rate, is_estimated, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, from_currency, to_currency, provider
                                 ORDER BY loaded_at DESC, rate DESC) AS rn
    FROM (
        SELECT rate_date::DATE AS rate_date, upper({{strip:from_currency}}) AS from_currency,
               upper({{strip:to_currency}}) AS to_currency,
               coalesce(nullif({{strip:provider}}, ''), 'MANUAL_CSV') AS provider,
               rate::DECIMAL(18, 10) AS rate,
               coalesce({{strip:is_estimated}} IN ('1', 'true', 'TRUE'), false) AS is_estimated,
               loaded_at::TIMESTAMP AS loaded_at
        FROM fx_quotes
    )
)
WHERE rn = 1
