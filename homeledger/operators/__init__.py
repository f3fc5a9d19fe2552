"""Reusable DataFrame transformations for extracting, cleaning and matching listings."""
