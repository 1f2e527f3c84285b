"""Readers and writers for stored tables, output folders, exports, document files and SQL tables."""
