-- uses: score_history
SELECT earlier.signal_label AS from_label, later.signal_label AS to_label, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS probability
FROM score_history later
ASOF JOIN score_history earlier ON later.ticker = earlier.ticker AND later.trade_date > earlier.trade_date
GROUP BY from_label, to_label
