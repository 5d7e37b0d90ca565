year(epoch_ms(open_time))::INT AS year, month(epoch_ms(open_time))::INT AS month, day(epoch_ms(open_time))::INT AS day
