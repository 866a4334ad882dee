"""Merge change data capture (CDC) feeds into the sources and monitor the incoming changes."""
