"""Define the four source order systems and combine their extracts into one table of source rows."""
