"""Plans for the sensor reading archive."""
