"""Warehouse plans: silver cleaning, the gold star schema, marts, business
queries, catalog publishing and the end-to-end pipeline."""
