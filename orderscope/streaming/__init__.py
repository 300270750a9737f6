"""Structured Streaming jobs: the delivered-order fact and daily order KPIs
kept current as raw rows arrive, late and repeated rows included."""
