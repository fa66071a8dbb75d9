"""Gloomcast uses Spark to compute daily gloom scores for cities from music charts and weather."""

__version__ = "0.1.0"
