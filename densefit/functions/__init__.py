"""Column expressions, and the NumPy kernels that tasks apply to Arrow batches."""
