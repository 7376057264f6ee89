"""Models trained on the point tables and the product-customer dataset."""
