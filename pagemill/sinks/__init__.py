"""Writers for stores, archives, logs and exports. All writes are idempotent."""
