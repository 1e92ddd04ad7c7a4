"""Models trained on archived sensor readings."""
