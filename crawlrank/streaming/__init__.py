"""Streaming jobs over the store listing and the edge exports."""
