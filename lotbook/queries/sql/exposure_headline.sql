SELECT coalesce(sum(value), 0) AS total_value, count(*) AS open_positions, count(DISTINCT sym) AS distinct_symbols,
       count(DISTINCT holder) AS holders, '$' || format('{:,}', round_even(total_value, 0)::BIGINT) AS total_dollars
FROM ${open_lots}
