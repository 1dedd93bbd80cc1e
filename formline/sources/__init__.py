"""Readers for the raw inputs and the stored tables that jobs write."""
