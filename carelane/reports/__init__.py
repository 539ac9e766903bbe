"""Management and data-quality reports built on the models."""
