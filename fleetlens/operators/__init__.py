"""Reusable relational operators, one module per subject area."""
