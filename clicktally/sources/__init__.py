"""Data sources and sinks: logs, tables, quarantines and working directories."""
