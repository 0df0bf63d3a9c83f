"""Text corpus preparation for language model training. The core library doesn't depend on it."""
