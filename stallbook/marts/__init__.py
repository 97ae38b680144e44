"""Monthly customer and craftsman data marts, and their incremental refresh."""
