"""Weekly demand forecasting from supplier invoices, on PySpark."""

__version__ = "0.1.0"
