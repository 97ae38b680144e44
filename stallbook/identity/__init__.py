"""Customer identity resolution across the warehouse and the source systems."""
