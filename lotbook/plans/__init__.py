"""Jobs that read from and publish to a warehouse. Each is safe to interrupt at any point and rerun."""
