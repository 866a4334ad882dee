-- with recent: int_segment_burn_curves curves_from=2026-01-17
SELECT * FROM recent
