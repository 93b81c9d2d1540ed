"""Class rebalancing, repeat-buyer classifiers and model evaluation."""
