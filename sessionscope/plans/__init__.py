"""Report and analysis jobs built from the operators."""
