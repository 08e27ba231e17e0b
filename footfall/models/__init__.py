"""Models trained on and applied to the request log."""
