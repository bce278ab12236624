"""Readers and writers: observation tables, raw delivery lines, CSV files, stored state."""
