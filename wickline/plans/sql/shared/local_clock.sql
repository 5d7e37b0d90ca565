timezone('America/Mexico_City', timezone('UTC', epoch_ms(open_time)))
