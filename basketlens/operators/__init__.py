"""Business computations as ``DataFrame -> DataFrame`` functions."""
