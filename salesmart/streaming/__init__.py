"""Structured Streaming jobs: sales lines and workbook files as they arrive."""
