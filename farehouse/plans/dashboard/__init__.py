"""Small, sorted datasets for the dashboard."""
