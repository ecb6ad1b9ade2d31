-- uses: orphan_tickers, factor_coverage, ohlc_violations
SELECT (SELECT count(*) FROM market_data) AS market_rows,
    (SELECT count(*) FROM expert_scores) AS expert_score_rows,
    (SELECT count(*) FROM stock_scores) AS stock_score_rows,
    (SELECT count(*) FROM orphan_tickers) AS n_orphan_tickers,
    price_ticker_days,
    expert_score_ticker_days,
    (SELECT count(*) FROM ohlc_violations) AS n_ohlc_violations
FROM factor_coverage
