"""Models trained on device events. Each has one function to fit and save it and one to apply it."""
