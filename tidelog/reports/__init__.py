"""Reports on words, devices, blocks and log health."""
