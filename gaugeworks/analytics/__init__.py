"""Reports over the reading archive, the topic and the character catalog."""
