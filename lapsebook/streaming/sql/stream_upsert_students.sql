-- with merged_students: merged_source source=raw_students feed=student_feed key=student_id
SELECT * FROM merged_students
