SELECT date_trunc('hour', utc) AS hour_start, count(*) AS n_updates,
    count(*) FILTER (high_price < low_price OR close_price > high_price OR close_price < low_price) AS n_broken,
    count(*) - count(close_price) AS n_null_close,
    count(*) FILTER (utc::DATE > trade_date) AS n_late
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(collected_at)) AS utc FROM price_feed)
GROUP BY ALL
