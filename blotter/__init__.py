"""Blotter: a Spark data warehouse for police incidents and related public statistics."""

__version__ = "0.1.0"
