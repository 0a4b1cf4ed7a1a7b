"""Table operators: reusable ``DataFrame -> DataFrame`` transformations for building jobs."""
