"""Vector expressions on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column) -> Column:
    return sqrt(dot(vector, vector))
