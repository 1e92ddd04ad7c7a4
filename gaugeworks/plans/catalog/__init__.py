"""Plans for the character catalog."""
