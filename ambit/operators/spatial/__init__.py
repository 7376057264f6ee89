"""Distance joins over point tables.

A point table has a unique ``point_id``, which also defines the point order, and a ``vec`` of
finite coordinates with the same length in every row. A ``weight`` column is optional.
"""
