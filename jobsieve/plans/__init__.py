"""Jobs that update the store or publish from it. Each job is atomic and idempotent."""
