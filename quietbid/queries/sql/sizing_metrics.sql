-- uses: position_sizing
SELECT sizing_caveat, avg(suggested_weight) AS suggested_weight, avg(kelly_full) AS kelly_full,
    avg(win_rate) AS win_rate, avg(payoff_ratio) AS payoff_ratio, max(edge_sample_size) AS edge_sample_size
FROM position_sizing
GROUP BY sizing_caveat
