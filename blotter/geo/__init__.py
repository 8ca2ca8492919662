"""Boundary geometries and spatial operations."""
