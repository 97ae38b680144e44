"""Read, load and repair the star schema of craftsmen, products, customers and orders."""
