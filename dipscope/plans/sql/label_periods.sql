SELECT *, 'Week_' || (floor((date - DATE '2026-02-23') / 7)::BIGINT + 1) AS week
FROM shift_counts
