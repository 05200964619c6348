"""Product-review analytics on Spark: which category is worth entering, and why."""

__version__ = "0.1.0"
