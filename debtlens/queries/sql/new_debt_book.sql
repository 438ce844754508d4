SELECT * EXCLUDE (drawn, drawn_pv) FROM union_schedules
