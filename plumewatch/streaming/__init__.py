"""Structured Streaming jobs: loader, guards, detector and monitors."""
