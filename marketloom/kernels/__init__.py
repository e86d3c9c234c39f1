"""The NumPy arithmetic that tasks run on one asset, or on one block of rows, at a time."""
