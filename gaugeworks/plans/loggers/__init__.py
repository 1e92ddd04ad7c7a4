"""Plans for the data loggers' CSV files."""
