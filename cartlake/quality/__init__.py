"""Data quality checks for exports with no enforced schema, primary keys or foreign keys."""
