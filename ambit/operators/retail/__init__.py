"""Product popularity: the number of distinct customers who bought a product.

Most operators take *purchases*, as selected by :func:`~ambit.operators.retail.purchases.purchases`.
To avoid skew, they aggregate by product and customer before aggregating by product, which spreads
even the most popular product across the whole cluster.
"""
