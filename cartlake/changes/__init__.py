"""Change detection between loads and incremental table updates."""
