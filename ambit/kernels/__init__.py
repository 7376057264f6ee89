"""NumPy kernels that run inside Spark tasks on bounded batches of rows."""
