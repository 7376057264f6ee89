"""k-center clustering with outliers, and the evaluation of center sets.

The goal is to choose at most k points as centers, minimizing the maximum distance from a point to
its nearest center after excluding the z farthest points. That distance is the *objective*.
A center table has ``center_rank`` and ``vec`` columns.
"""
