"""Sessions, settings, checkpoints and access to the shared file system."""
