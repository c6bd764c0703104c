"""End-to-end jobs that read deliveries and write to the store."""
