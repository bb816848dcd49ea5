"""DataFrame-to-DataFrame steps: delivery choice, cleaning and enrichment."""
