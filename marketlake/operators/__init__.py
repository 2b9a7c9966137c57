"""Generic operators: cleaning, data-quality audits and approximate aggregates.

They know nothing about e-commerce; table specs supply keys and defaults.
"""
