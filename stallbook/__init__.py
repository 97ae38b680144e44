"""Order warehouse, customer mart and loyalty analytics for a handmade-goods marketplace, on Spark."""
