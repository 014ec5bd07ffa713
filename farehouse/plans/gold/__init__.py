"""Gold metric tables aggregated from the clean trips."""
