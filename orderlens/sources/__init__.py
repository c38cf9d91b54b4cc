"""Scans, typed bundles and sinks for the shop tables."""
