"""Models trained on the index: slot estimation, failure risk, wallet segmentation and layout inference."""
