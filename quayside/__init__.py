"""Exchange-rate, consumer-price, customs and food-trade warehouses built with PySpark."""

__version__ = "0.1.0"
