"""classifykit: a Spark-native tabular classification workbench.

Reads labelled tables (CSV, spreadsheet cells, LIBSVM lines or any DataFrame),
cleans and encodes them, makes reproducible hash splits, trains logistic
regression, decision trees and exact k-nearest-neighbour classifiers, and
returns predictions and metrics as DataFrames. All row-level work runs on
Spark; only model-sized values (fill values, dictionaries, coefficients)
reach the Python driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
