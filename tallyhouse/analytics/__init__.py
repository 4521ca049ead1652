"""Revenue, order, customer, catalogue and market basket analytics."""
