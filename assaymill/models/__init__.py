"""Retail warehouse models, each defined as a function of its upstream tables."""
