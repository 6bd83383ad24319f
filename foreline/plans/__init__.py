"""Jobs that compose operators. This is the only layer that writes to the store."""
