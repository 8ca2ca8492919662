"""Analytical warehouse queries used by the dashboard."""
