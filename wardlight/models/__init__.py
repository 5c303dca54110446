"""Statistical and machine learning models for baselines, risk scoring, segmentation, forecasting and outlier detection."""
