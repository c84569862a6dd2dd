"""Models trained on athlete starts: race forecasts, miss cost regression and style clustering."""
