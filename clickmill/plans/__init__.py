"""End-to-end jobs that combine sources, operators and stores, and are safe to rerun."""
