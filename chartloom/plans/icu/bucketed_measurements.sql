SELECT * FROM $windowed_measurements
