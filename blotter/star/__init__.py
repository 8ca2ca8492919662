"""Dimension, supplementary and fact tables of the incident mart."""
