"""DataFrame transformations, independent of storage paths and shared by batch and streaming jobs."""
