"""Models trained on CDC data: load forecasting, cancellation risk, segmentation and recommendations."""
