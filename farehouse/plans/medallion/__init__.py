"""End-to-end pipeline orchestration and cross-layer reconciliation."""
