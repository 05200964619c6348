"""Models trained on reviews. Predictive models are applied to held-out reviews."""

# Floating-point sums across partitions vary slightly between runs, so predictions are rounded to
# this many decimals for reproducibility.
DECIMALS = 6
