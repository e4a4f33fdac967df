"""Machine learning models trained on the stored bills."""

# Pass as Spark ML's `maxIter` so that only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1
