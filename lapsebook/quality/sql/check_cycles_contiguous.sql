SELECT * FROM previous_cycle_end p WHERE date_diff('day', p.previous_cycle_end, cycle_start) <> 0
