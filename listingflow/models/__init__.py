"""Models and out-of-fold stacking utilities."""
