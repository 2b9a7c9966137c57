"""marketlake: an e-commerce warehouse built on Spark DataFrames.

Raw marketplace tables (customers, orders, order lines, reviews, products)
are landed as bronze, audited and cleaned into silver, modelled as a gold
star schema with summary marts, and published for SQL.  Every builder is a
lazy DataFrame-to-DataFrame function, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
