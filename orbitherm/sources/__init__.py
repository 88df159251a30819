"""Readers and writers: feed tables, CSV deliveries, metadata, predictions and stored tables."""
