"""Warehouse reports for the loyalty programme, promotions and operations.

Unless stated otherwise, reports include every fact row with a match in all three dimensions, regardless of order
status, and treat null prices as zero.
"""
