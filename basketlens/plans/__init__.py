"""Whole jobs: named reports, the warehouse build and the model store."""
