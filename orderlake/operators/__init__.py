"""Operators: DataFrame-to-DataFrame building blocks of every layer and report."""
