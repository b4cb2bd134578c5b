"""DataFrame-to-DataFrame operators, independent of specific tables and output locations."""
