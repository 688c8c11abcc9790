"""Generic DataFrame transformations that don't depend on any particular table.

They assume skewed data, where a single key or value may account for a third of all rows. Column
names that start with an underscore are reserved for intermediate results.
"""
