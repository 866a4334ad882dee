-- with merged_lessons: merged_source source=raw_lessons feed=lesson_feed key=lesson_id
SELECT * FROM merged_lessons
