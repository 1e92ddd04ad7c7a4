"""Plans for the recorded sensor topic."""
