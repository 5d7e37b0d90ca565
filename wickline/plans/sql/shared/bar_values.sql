if(isnan(bar[1]), NULL, bar[1])::BIGINT AS open_time,
if(isnan(bar[2]), NULL, bar[2]) AS open,
if(isnan(bar[3]), NULL, bar[3]) AS high,
if(isnan(bar[4]), NULL, bar[4]) AS low,
if(isnan(bar[5]), NULL, bar[5]) AS close,
if(isnan(bar[6]), NULL, bar[6]) AS volume
