SELECT * FROM int_lesson_cycles
