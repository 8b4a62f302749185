"""Expression builders for CSV fields, lenient parsing, pricing, weeks and error metrics.

They take and return Spark SQL strings, for use with ``selectExpr``, ``where`` and the helpers in ``sql_text``.
PySpark makes about ten JVM calls per operator in a ``Column`` expression, which would add
up to a second of overhead for every job and micro-batch.
"""
