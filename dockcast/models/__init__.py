"""Demand models. Each is a Spark ML ``Transformer`` that adds a ``prediction`` column to a DataFrame of targets."""
