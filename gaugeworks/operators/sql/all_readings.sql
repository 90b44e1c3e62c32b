SELECT * FROM meter_readings
