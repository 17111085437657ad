"""Models trained on warehouse data: classification, segmentation, forecasts and anomalies."""
