-- An increment must end where a full rebuild does.
FROM daily_positions
