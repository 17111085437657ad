"""Jobs that build and maintain a persisted warehouse."""
