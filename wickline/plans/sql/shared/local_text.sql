strftime($local_clock, '%Y-%m-%d %H:%M')
