"""DataFrame-to-DataFrame steps of the replicator's passes."""
