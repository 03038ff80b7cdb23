"""Models that estimate the effect of financial ownership on ratings and make related predictions.

Spark aggregates the data into sums whose count is independent of the number of agencies. Only those
sums and the fitted coefficients are handled in Python, and no result depends on the partitioning.
"""
