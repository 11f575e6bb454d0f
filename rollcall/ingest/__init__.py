"""Execute planned requests, parse the responses and write the profiles."""
