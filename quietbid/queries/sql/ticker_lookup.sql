-- uses: latest_per_ticker, score_history
WITH asked AS (
    SELECT request_id,
        translate(trim(ticker_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker
    FROM ticker_requests
)
SELECT request_id, asked.ticker AS asked_ticker, l.ticker IS NOT NULL AS found,
    l.trade_date, l.bandar_score, l.signal_label,
    (SELECT count(*) FROM score_history s WHERE s.ticker = asked.ticker) AS history_rows,
    (SELECT min(trade_date) FROM score_history s WHERE s.ticker = asked.ticker) AS first_scored
FROM asked LEFT JOIN latest_per_ticker l ON l.ticker = asked.ticker
