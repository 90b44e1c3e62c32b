SELECT * FROM meter_readings WHERE valorConv IS NOT NULL
