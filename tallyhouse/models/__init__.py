"""Models built on order history: customer segmentation, revenue forecasting and recommendations."""
