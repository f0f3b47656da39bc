"""Models trained on the readings: calibration, forecasting, spatial estimation and pattern mining."""
