"""E-commerce analytics as DataFrame transformations, with one module per subject area."""
