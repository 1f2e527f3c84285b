"""Main-text extraction from web pages. ``extraction`` is the entry point; the rest are helpers."""
