-- with october: dated_positions as_of=2025-10-31
-- with november: dated_positions as_of=2025-11-30
-- with december: dated_positions as_of=2025-12-31
-- with january: dated_positions as_of=2026-01-31
-- with february: dated_positions as_of=2026-02-28
-- with march: dated_positions as_of=2026-03-31
FROM october UNION ALL FROM november UNION ALL FROM december
UNION ALL FROM january UNION ALL FROM february UNION ALL FROM march
