"""MLlib and count-based models trained on tracks and labels."""
