"""Models trained on the link graph and the timing log."""
