"""Models trained on the event feeds: recommendations, scoring, segmentation and forecasting."""
