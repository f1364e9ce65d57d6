SELECT * FROM ${stage_positions} WHERE ticker IS NOT NULL
