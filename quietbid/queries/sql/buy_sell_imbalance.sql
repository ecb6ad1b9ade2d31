SELECT ticker, trade_date,
    sum(ifnull(buy_value, 0))::BIGINT AS total_buy,
    sum(ifnull(sell_value, 0))::BIGINT AS total_sell,
    abs(total_buy - total_sell) / greatest(total_buy, total_sell) AS imbalance
FROM broker_summary
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ticker, trade_date
HAVING greatest(total_buy, total_sell) > 0 AND 50 * abs(total_buy - total_sell) > greatest(total_buy, total_sell)
