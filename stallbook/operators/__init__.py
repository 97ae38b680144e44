"""Domain-independent DataFrame operators that Spark doesn't provide."""
