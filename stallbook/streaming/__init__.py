"""Structured Streaming versions of the ingestion, load and refresh jobs, for live source systems.

No job uses a watermark, because late data must never be dropped. Every job can be stopped or crash at any
point and be restarted on the same output folder without losing or duplicating rows.
"""
