SELECT data, valorConv FROM meter_readings ORDER BY data ASC NULLS LAST
