"""Reusable DataFrame operators behind the analytics jobs."""
