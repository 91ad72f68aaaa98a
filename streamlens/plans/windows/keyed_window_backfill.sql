SELECT * FROM keyed_window_avg WHERE window_start % 4000 = 0
