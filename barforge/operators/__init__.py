"""DataFrame-to-DataFrame operators over the store's tables."""
