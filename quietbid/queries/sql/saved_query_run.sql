-- uses: strict_stealth_screen, persistent_accumulation_screen, sizing_with_real_edge
-- uses: distribution_warning, edge_disclosure
SELECT 'strict_stealth_screen' AS query_name, (row_number() OVER (ORDER BY bandar_score DESC, ticker))::INT AS row_no,
    ticker AS subject, bandar_score AS figure
FROM strict_stealth_screen
UNION ALL
SELECT 'persistent_accumulation_screen',
    (row_number() OVER (ORDER BY persist_days_20d DESC, bandar_score DESC, ticker))::INT AS row_no, ticker, bandar_score
FROM persistent_accumulation_screen QUALIFY row_no <= 10
UNION ALL
SELECT 'sizing_with_real_edge', (row_number() OVER (ORDER BY suggested_weight DESC, ticker))::INT,
    ticker, suggested_weight
FROM sizing_with_real_edge
UNION ALL
SELECT 'distribution_warning', (row_number() OVER (ORDER BY bandar_score, ticker))::INT AS row_no, ticker, bandar_score
FROM distribution_warning QUALIFY row_no <= 10
UNION ALL
SELECT 'edge_disclosure', (row_number() OVER (ORDER BY signal_label, sizing_caveat))::INT,
    signal_label || '/' || sizing_caveat, n_tickers::DOUBLE
FROM edge_disclosure
