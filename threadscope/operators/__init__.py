"""Reusable DataFrame operators: windows, top-k, reply credits, thread roots, ordered scans, lateness, rollover."""
