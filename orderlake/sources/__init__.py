"""Readers for topics, dimensions and metric tables, batch and streaming."""
