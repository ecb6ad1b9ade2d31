-- uses: broker_net
WITH shares AS (
    SELECT *, if(net_value > 0, net_value, 0) AS bought,
        bought / nullif(sum(bought) OVER (PARTITION BY ticker, trade_date), 0) AS share
    FROM broker_net
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
)
SELECT ticker, trade_date,
    0.5::DOUBLE * sum(gross_value) AS total_value,
    sum(bought)::BIGINT AS total_net_buy,
    ifnull(sum(net_value) FILTER (is_foreign), 0)::BIGINT AS foreign_net_value,
    ifnull(sum(share * share ORDER BY share), 0) AS buy_hhi,
    first(broker_code ORDER BY net_value DESC NULLS LAST, broker_code NULLS LAST) AS top_buyer_code,
    max(share) AS top_buyer_share
FROM shares
GROUP BY ALL
