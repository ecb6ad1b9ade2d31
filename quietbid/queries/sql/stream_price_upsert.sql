SELECT DISTINCT ON (ticker, trade_date)
    ticker, trade_date, open_price, high_price, low_price, close_price, volume_shares,
    round(ifnull(close_price * volume_shares, 0))::DECIMAL(38, 0) AS value_idr,
    update_id,
    make_timestamp(epoch_us(price_feed.collected_at)) AS collected_at
FROM price_feed
ORDER BY price_feed.collected_at DESC, update_id DESC
