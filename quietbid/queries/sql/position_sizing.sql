-- uses: latest_per_ticker, explain_sizing
SELECT ticker, trade_date, close_price, e.bandar_score, e.signal_label, persist_days_20d,
    round((100 * ret_20d)::DECIMAL(38, 11), 2)::DOUBLE AS ret_20d_pct,
    e.n_obs AS edge_sample_size,
    round(e.win_rate::DECIMAL(38, 13), 4)::DOUBLE AS win_rate,
    round(e.payoff_ratio::DECIMAL(38, 13), 4)::DOUBLE AS payoff_ratio,
    round(if(kelly_raw > 0, kelly_raw, 0)::DECIMAL(38, 13), 4)::DOUBLE AS kelly_full,
    suggested_weight, sizing_caveat
FROM latest_per_ticker JOIN explain_sizing e USING (ticker)
