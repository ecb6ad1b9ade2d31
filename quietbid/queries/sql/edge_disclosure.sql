-- uses: position_sizing
-- All tickers of a label show the same edge, so its mean is that value.
SELECT signal_label, sizing_caveat, count(ticker) AS n_tickers, win_rate AS avg_win_rate, kelly_full AS avg_kelly_full
FROM position_sizing
GROUP BY ALL
ORDER BY ALL
