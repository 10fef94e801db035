"""End-to-end queries and jobs built from the operators."""
