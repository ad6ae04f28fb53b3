"""Sinks: replay-safe file writes, printing, collecting, custom callbacks."""
