SELECT 'student_feed' AS feed_name, change_id, received_at, is_deleted, student_id AS record_id,
    join_ts AS record_ts FROM student_feed
UNION ALL
SELECT 'payment_feed', change_id, received_at, is_deleted, payment_id, payment_ts FROM payment_feed
UNION ALL
SELECT 'lesson_feed', change_id, received_at, is_deleted, lesson_id, booking_ts FROM lesson_feed
