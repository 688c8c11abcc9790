SELECT nullif(block_group, '') AS block_group, median_income, median_age
FROM demographics
