"""Models trained on order history: forecasting, segmentation, churn and recommendations."""
