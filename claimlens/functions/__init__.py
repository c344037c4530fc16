"""Column expressions: exact arithmetic, calendar periods, text cleaning and business rules.

All functions use Spark built-ins, with no Python UDFs. Arguments typed ``str`` are column names or
Spark SQL expressions: a SQL expression needs a single Py4J call, whereas the equivalent chain of
Column operators takes hundreds.
"""
