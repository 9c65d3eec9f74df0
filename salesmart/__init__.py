"""Dimensional modelling and sales analytics on Spark DataFrames.

Raw wide sale rows become a staging table, a star schema and a conformed
snowflake; the star feeds six sales marts and their exports.
"""

__version__ = "0.1.0"
