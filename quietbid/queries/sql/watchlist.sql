-- uses: latest_per_ticker
SELECT ticker, company_name, sector, trade_date, close_price, bandar_score, signal_label, persist_days_20d,
    round((100 * ret_20d)::DECIMAL(38, 11), 2)::DOUBLE AS ret_20d_pct,
    avg_value_20d, src_bandar_signal, src_smart_money_label
FROM latest_per_ticker
LEFT JOIN issuers USING (ticker)
LEFT JOIN (SELECT DISTINCT * FROM stock_scores) USING (ticker, trade_date)
