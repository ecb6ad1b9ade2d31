-- uses: latest_per_ticker, kelly_fraction
SELECT count(*) AS n_scored, count(kelly_raw) AS n_proven,
    count(*) FILTER (signal_label <> 'NEUTRAL') AS n_signalled,
    count(kelly_raw) FILTER (signal_label <> 'NEUTRAL') AS n_signalled_proven
FROM latest_per_ticker LEFT JOIN (FROM kelly_fraction WHERE n_obs >= 50 AND kelly_raw > 0) USING (signal_label)
