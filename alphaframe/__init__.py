"""alphaframe: factor research on date-by-asset return panels, built on Spark DataFrames.

The library turns raw return deliveries and factor prints into a clean panel, derives causal
features and forward-return targets, fits linear, tree and neural models in purged walk-forward
folds, measures signals by cross-sectional rank correlation, and evaluates long-short portfolios.
Every function takes and returns DataFrames; fold, model, configuration and cost are key columns.
"""

__all__ = ["session"]
