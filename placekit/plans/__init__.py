"""End-to-end jobs: each reads a workspace, applies operators and publishes its outputs."""
