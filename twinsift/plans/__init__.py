"""Query plans that stay parallel under skew: similarity joins, graph traversal and running totals.

They are independent of the passenger schema and are composed by the operators.
"""
