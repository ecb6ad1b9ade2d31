-- uses: scores_by_setting
-- The scores of the default setting, with their ranks.
SELECT * FROM scores_by_setting WHERE min_value = 1_000_000_000 AND weighting = 'default'
