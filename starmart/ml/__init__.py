"""Features, classifiers and metrics for predicting whether an order line is profitable."""
