-- uses: label_outcomes
WITH tests AS (
    SELECT date_trunc('month', trade_date)::DATE AS test_month, signal_label,
        count(*) AS test_n, avg((r > 0)::INT) AS test_win_rate, avg(r) AS test_avg_ret
    FROM label_outcomes
    GROUP BY ALL
)
SELECT test_month, tests.signal_label, count(r) AS train_n, avg((r > 0)::INT) AS train_win_rate,
    train_win_rate - (1 - train_win_rate) * nullif(avg(-r) FILTER (r <= 0), 0) / avg(r) FILTER (r > 0) AS train_kelly,
    test_n, test_win_rate, test_avg_ret
FROM tests LEFT JOIN label_outcomes known ON known.signal_label = tests.signal_label AND test_month - outcome_date > 7
GROUP BY test_month, tests.signal_label, test_n, test_win_rate, test_avg_ret
