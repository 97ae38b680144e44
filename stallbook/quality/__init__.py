"""Data quality reports on the extracts, the warehouse and the customer mart."""
