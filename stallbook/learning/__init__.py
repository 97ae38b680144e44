"""Models for the loyalty programme and planning. To avoid leakage, each trains only on pre-cutoff or other rows."""
