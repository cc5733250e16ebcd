"""Models trained on the silver tables: prediction, segmentation, forecasting and recommendation."""
