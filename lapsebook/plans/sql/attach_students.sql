SELECT payment_id, day_in_cycle, student_id, country_code, acquisition_channel FROM daily_positions
