"""Multi-step jobs: the nightly run, and dry runs of loads and refreshes."""
