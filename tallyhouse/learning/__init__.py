"""Models trained on the order history, and their evaluation metrics."""
