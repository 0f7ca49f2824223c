"""Readers of the landed fleet tables and their clean, typed forms."""
