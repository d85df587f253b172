"""Reusable DataFrame patterns shared by the analytics."""
