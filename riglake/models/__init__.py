"""Models trained on sessions and their samples."""
