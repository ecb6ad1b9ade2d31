-- uses: watchlist, position_sizing
SELECT ticker, company_name, sector, w.trade_date, w.bandar_score, w.signal_label, src_bandar_signal,
    edge_sample_size, suggested_weight, sizing_caveat
FROM watchlist w LEFT JOIN position_sizing USING (ticker)
