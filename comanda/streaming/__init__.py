"""Structured Streaming jobs.

``feeds`` ingests rows and runs queries. ``tracker``, ``activity`` and the table maintenance modules
contain the processing logic, and ``jobs`` connects them to a recorded log.
"""
