"""Reusable DataFrame operators over the change logs."""
