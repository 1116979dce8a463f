"""Readers of listing and review data."""
