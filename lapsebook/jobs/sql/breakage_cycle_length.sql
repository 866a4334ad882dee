-- with longer: mart_breakage_daily cycle_days=30
SELECT * FROM longer
