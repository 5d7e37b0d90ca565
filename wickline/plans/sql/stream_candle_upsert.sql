-- The stream must end where one batch merge does.
$candle_upsert
