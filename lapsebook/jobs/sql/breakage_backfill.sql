-- with earlier: mart_breakage_daily as_of=2026-01-15
SELECT * FROM earlier
