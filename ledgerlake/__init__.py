"""A Spark-native sales warehouse and reporting library.

Cleans an online shop's customer, product, order and order-line tables into a
star schema (four dimensions and a key-checked sales fact), answers the sales
dashboard's filtered reports as DataFrames, reads and writes the shop's raw
deliveries (INSERT dumps and CSV drops), keeps the fact current from streams,
and generates synthetic source tables of any size.
"""

__version__ = "0.1.0"
