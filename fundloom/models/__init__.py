"""Models for classification, clustering, forecasting, scoring and recommendation."""
